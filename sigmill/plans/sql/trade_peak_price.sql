-- Trailing 30-row peak of the next row's close over the trade calendar.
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
),
priced AS (
    SELECT * FROM numbered WHERE transactionPrice IS NULL OR transactionPrice <> 0
),
calendar AS (
    SELECT h.symbol, h.price_date, h.adj_close, t.row_id, t.transactionPrice
    FROM history h LEFT JOIN priced t ON h.symbol = t.symbol AND h.price_date = t.filingDate
),
shifted AS (
    SELECT *, lead(adj_close) OVER (PARTITION BY symbol
                                    ORDER BY price_date DESC, row_id ASC NULLS FIRST) AS s
    FROM calendar
),
peaks AS (
    SELECT *, max(s) OVER (PARTITION BY symbol ORDER BY price_date DESC, row_id ASC NULLS FIRST
                           ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS peak_price
    FROM shifted
)
SELECT symbol, price_date, row_id, peak_price FROM peaks
