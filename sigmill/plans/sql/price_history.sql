-- Each source's cut of the daily adjusted closes, first event to the as-of date.
WITH starts AS (
    SELECT 'insider' AS source, symbol, min(filingDate) AS first_date FROM insider_trades GROUP BY symbol
    UNION ALL SELECT 'rating', symbol, min(date) FROM analyst_ratings GROUP BY symbol
    UNION ALL SELECT 'estimate', symbol, min(date) FROM analyst_estimates GROUP BY symbol
)
SELECT s.source, p.symbol, p.price_date, p.adj_close
FROM daily_prices p JOIN starts s ON p.symbol = s.symbol AND p.price_date >= s.first_date
WHERE p.price_date < DATE '2025-07-01'
