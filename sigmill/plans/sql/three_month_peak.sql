-- Largest monthly peak among the previous, same and next month, never the first month.
WITH p AS (SELECT * FROM daily_prices WHERE price_date < DATE '2025-07-01'),
per_month AS (
    SELECT symbol, CAST(date_trunc('month', price_date) AS DATE) AS month, max(adj_close) AS max_close
    FROM p GROUP BY 1, 2
),
span AS (
    SELECT symbol, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month
    FROM per_month GROUP BY symbol
),
series AS (
    SELECT s.symbol, s.month, m.max_close,
           min(s.month) OVER (PARTITION BY s.symbol) AS first_month
    FROM span s LEFT JOIN per_month m ON s.symbol = m.symbol AND s.month = m.month
)
SELECT a.symbol, a.month, a.max_close,
       max(b.max_close) FILTER (WHERE b.month <> a.first_month) AS three_month_peak
FROM series a LEFT JOIN series b
  ON a.symbol = b.symbol AND b.month BETWEEN a.month - INTERVAL 1 MONTH AND a.month + INTERVAL 1 MONTH
GROUP BY a.symbol, a.month, a.max_close
