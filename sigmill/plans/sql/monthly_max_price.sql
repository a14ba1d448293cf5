-- Monthly peak close per symbol with a row for every month of its span.
WITH p AS (SELECT * FROM daily_prices WHERE price_date < DATE '2025-07-01'),
per_month AS (
    SELECT symbol, CAST(date_trunc('month', price_date) AS DATE) AS month,
           max(adj_close) AS max_close, count(*) AS n_days
    FROM p GROUP BY 1, 2
),
span AS (
    SELECT symbol, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM per_month GROUP BY symbol
)
SELECT s.symbol, s.month, m.max_close, coalesce(m.n_days, 0) AS n_days
FROM span s LEFT JOIN per_month m ON s.symbol = m.symbol AND s.month = m.month
