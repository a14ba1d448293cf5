-- Filing labels: centred three-month peak of the filing month against the next newer filing's.
WITH starts AS (SELECT symbol, min(date) AS start_date FROM analyst_estimates GROUP BY symbol),
per_month AS (
    SELECT p.symbol, CAST(date_trunc('month', p.price_date) AS DATE) AS month, max(p.adj_close) AS max_close
    FROM daily_prices p JOIN starts s ON p.symbol = s.symbol AND p.price_date >= s.start_date
    WHERE p.price_date < DATE '2025-07-01' GROUP BY 1, 2
),
span AS (
    SELECT symbol, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month,
           min(month) AS first_month
    FROM per_month GROUP BY symbol
),
peaks AS (
    SELECT a.symbol, a.month,
           max(b.max_close) FILTER (WHERE b.month <> a.first_month) AS peak
    FROM span a LEFT JOIN per_month b
      ON a.symbol = b.symbol AND b.month BETWEEN a.month - INTERVAL 1 MONTH AND a.month + INTERVAL 1 MONTH
    GROUP BY a.symbol, a.month
),
pairs AS (
    SELECT e.symbol, e.date AS estimate_date, s.date AS statement_date, s.period, s.fillingDate,
           CAST(date_trunc('month', s.fillingDate) AS DATE) AS filing_month
    FROM analyst_estimates e JOIN income_statements s
      ON e.symbol = s.symbol AND date_trunc('month', e.date) = date_trunc('month', s.date)
    WHERE s.revenue IS NOT NULL
),
labelled AS (
    SELECT p.*, k.peak,
           lag(k.peak) OVER (PARTITION BY p.symbol ORDER BY p.filing_month DESC, p.estimate_date DESC,
                             p.statement_date DESC, p.fillingDate DESC, p.period) AS later_peak
    FROM pairs p LEFT JOIN peaks k ON p.symbol = k.symbol AND p.filing_month = k.month
),
changes AS (
    SELECT *, CASE WHEN peak IS NULL OR later_peak IS NULL OR later_peak = 0 THEN NULL
                   ELSE (later_peak - peak) / later_peak * 100 END AS pct_change
    FROM labelled
)
SELECT *, CASE WHEN pct_change > 5 THEN 'Buy' WHEN pct_change <= 5 THEN 'Hold' END AS trend FROM changes
