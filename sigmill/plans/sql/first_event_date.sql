-- Earliest event date and row count per source and symbol, over all rows.
SELECT 'insider' AS source, symbol, min(filingDate) AS first_date, count(*) AS n_rows
FROM insider_trades WHERE symbol IS NOT NULL GROUP BY symbol
UNION ALL
SELECT 'rating', symbol, min(date), count(*) FROM analyst_ratings WHERE symbol IS NOT NULL GROUP BY symbol
UNION ALL
SELECT 'estimate', symbol, min(date), count(*) FROM analyst_estimates WHERE symbol IS NOT NULL GROUP BY symbol
