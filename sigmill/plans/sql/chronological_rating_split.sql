-- Labelled rating months in time order, the newest fifth as test.
WITH numbered AS (
    SELECT *, CAST(date_trunc('month', date) AS DATE) AS month,
           row_number() OVER (
               PARTITION BY symbol
               ORDER BY date NULLS FIRST, analystRatingsbuy NULLS FIRST,
                        analystRatingsHold NULLS FIRST, analystRatingsSell NULLS FIRST,
                        analystRatingsStrongSell NULLS FIRST,
                        analystRatingsStrongBuy NULLS FIRST) AS row_id
    FROM analyst_ratings
    WHERE symbol IS NOT NULL AND date IS NOT NULL
),
starts AS (SELECT symbol, min(date) AS start_date FROM analyst_ratings GROUP BY symbol),
peaks AS (
    SELECT p.symbol, CAST(date_trunc('month', p.price_date) AS DATE) AS month,
           max(p.adj_close) AS max_close
    FROM daily_prices p JOIN starts s ON p.symbol = s.symbol AND p.price_date >= s.start_date
    WHERE p.price_date < DATE '2025-07-01'
    GROUP BY 1, 2
),
joined AS (
    SELECT n.symbol, n.row_id, n.month, k.max_close
    FROM numbered n LEFT JOIN peaks k ON n.symbol = k.symbol AND n.month = k.month
),
nexts AS (
    SELECT *, lead(max_close) OVER (PARTITION BY symbol ORDER BY month, row_id) AS next_close
    FROM joined
),
changes AS (
    SELECT *, CASE WHEN max_close IS NULL OR next_close IS NULL OR next_close = 0 THEN NULL
                   ELSE (next_close - max_close) / next_close * 100 END AS pct_change
    FROM nexts
),
rlabels AS (
    SELECT *, CASE WHEN pct_change > 5 THEN 'Buy' WHEN pct_change <= 5 THEN 'Hold' END AS trend
    FROM changes
),
rsplit AS (
    SELECT symbol, row_id, trend,
           CAST(row_number() OVER (PARTITION BY symbol ORDER BY month, row_id) AS INTEGER) AS position,
           count(*) OVER (PARTITION BY symbol) AS n
    FROM rlabels WHERE trend IS NOT NULL
)
SELECT symbol, row_id, position, trend,
       CASE WHEN position > n - ceil(n / 5.0) THEN 'test' ELSE 'train' END AS split FROM rsplit
