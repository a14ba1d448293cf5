-- Priced trades whose filing date is not a trading day of their price history.
WITH numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY symbol
        ORDER BY change NULLS FIRST, currency NULLS FIRST, filingDate NULLS FIRST,
                 id NULLS FIRST, isDerivative NULLS FIRST, name NULLS FIRST, share NULLS FIRST,
                 source NULLS FIRST, symbol NULLS FIRST, transactionCode NULLS FIRST,
                 transactionDate NULLS FIRST, transactionPrice NULLS FIRST) AS row_id
    FROM insider_trades
    WHERE symbol IS NOT NULL AND filingDate IS NOT NULL
),
starts AS (
    SELECT symbol, min(filingDate) AS start_date FROM insider_trades GROUP BY symbol
),
history AS (
    SELECT p.symbol, p.price_date, p.adj_close
    FROM daily_prices p JOIN starts s ON p.symbol = s.symbol AND p.price_date >= s.start_date
    WHERE p.price_date < DATE '2025-07-01'
)
SELECT t.symbol, t.row_id, t.filingDate, CAST(isodow(t.filingDate) AS INTEGER) AS day_of_week,
       EXISTS (SELECT 1 FROM history h2 WHERE h2.symbol = t.symbol) AS has_prices
FROM numbered t
WHERE t.transactionPrice IS NOT NULL AND t.transactionPrice <> 0
  AND NOT EXISTS (SELECT 1 FROM history h WHERE h.symbol = t.symbol AND h.price_date = t.filingDate)
