-- Each rating row with its month's peak close from its own prices since the first rating.
WITH numbered AS (
    SELECT *, CAST(date_trunc('month', date) AS DATE) AS month,
           row_number() OVER (PARTITION BY symbol ORDER BY date NULLS FIRST,
               analystRatingsbuy NULLS FIRST, analystRatingsHold NULLS FIRST,
               analystRatingsSell NULLS FIRST, analystRatingsStrongSell NULLS FIRST,
               analystRatingsStrongBuy NULLS FIRST) AS row_id
    FROM analyst_ratings WHERE symbol IS NOT NULL AND date IS NOT NULL
),
starts AS (SELECT symbol, min(date) AS start_date FROM analyst_ratings GROUP BY symbol),
peaks AS (
    SELECT p.symbol, CAST(date_trunc('month', p.price_date) AS DATE) AS month, max(p.adj_close) AS max_close
    FROM daily_prices p JOIN starts s ON p.symbol = s.symbol AND p.price_date >= s.start_date
    WHERE p.price_date < DATE '2025-07-01' GROUP BY 1, 2
)
SELECT n.symbol, n.row_id, n.month, n.analystRatingsbuy, n.analystRatingsHold, n.analystRatingsSell,
       n.analystRatingsStrongSell, n.analystRatingsStrongBuy, k.max_close
FROM numbered n LEFT JOIN peaks k ON n.symbol = k.symbol AND n.month = k.month
