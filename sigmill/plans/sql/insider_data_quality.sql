-- Per-symbol counts of the trade defects that decide labelling.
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
),
changes AS (
    SELECT symbol, row_id, price_date AS filingDate, transactionPrice, peak_price,
           CASE WHEN peak_price IS NULL OR peak_price = 0 THEN NULL
                ELSE (peak_price - transactionPrice) / peak_price * 100 END AS pct_change
    FROM peaks
    WHERE row_id IS NOT NULL AND transactionPrice IS NOT NULL
),
labels AS (
    SELECT *, CASE WHEN pct_change > 5 THEN 'Buy' WHEN pct_change <= 5 THEN 'Hold' END AS trend
    FROM changes
)
, distinct_rows AS (
    SELECT symbol, count(*) AS n_distinct FROM (SELECT DISTINCT * FROM insider_trades) GROUP BY symbol
),
unmatched AS (
    SELECT t.symbol, count(*) AS n_unmatched FROM insider_trades t
    WHERE t.transactionPrice IS NOT NULL AND t.transactionPrice <> 0
      AND NOT EXISTS (SELECT 1 FROM history h WHERE h.symbol = t.symbol AND h.price_date = t.filingDate)
    GROUP BY t.symbol
),
labelled AS (SELECT symbol, count(*) AS n_labelled FROM labels GROUP BY symbol)
SELECT t.symbol, count(*) AS n_rows,
       count(*) FILTER (WHERE t.transactionPrice = 0) AS n_zero_price,
       count(*) FILTER (WHERE t.transactionPrice IS NULL) AS n_null_price,
       count(*) - any_value(d.n_distinct) AS n_repeated,
       coalesce(any_value(u.n_unmatched), 0) AS n_unmatched,
       coalesce(any_value(l.n_labelled), 0) AS n_labelled
FROM insider_trades t
LEFT JOIN distinct_rows d ON d.symbol = t.symbol
LEFT JOIN unmatched u ON u.symbol = t.symbol
LEFT JOIN labelled l ON l.symbol = t.symbol
GROUP BY t.symbol
