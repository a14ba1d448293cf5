-- Trade, rating and filing labels in one long table.
WITH i_numbered AS (
    SELECT *, row_number() OVER (
        PARTITION BY symbol
        ORDER BY change NULLS FIRST, currency NULLS FIRST, filingDate NULLS FIRST,
                 id NULLS FIRST, isDerivative NULLS FIRST, name NULLS FIRST, share NULLS FIRST,
                 source NULLS FIRST, symbol NULLS FIRST, transactionCode NULLS FIRST,
                 transactionDate NULLS FIRST, transactionPrice NULLS FIRST) AS row_id
    FROM insider_trades
    WHERE symbol IS NOT NULL AND filingDate IS NOT NULL
),
i_starts AS (
    SELECT symbol, min(filingDate) AS start_date FROM insider_trades GROUP BY symbol
),
i_history AS (
    SELECT p.symbol, p.price_date, p.adj_close
    FROM daily_prices p JOIN i_starts s ON p.symbol = s.symbol AND p.price_date >= s.start_date
    WHERE p.price_date < DATE '2025-07-01'
),
i_priced AS (
    SELECT * FROM i_numbered WHERE transactionPrice IS NULL OR transactionPrice <> 0
),
i_calendar AS (
    SELECT h.symbol, h.price_date, h.adj_close, t.row_id, t.transactionPrice
    FROM i_history h LEFT JOIN i_priced t ON h.symbol = t.symbol AND h.price_date = t.filingDate
),
i_shifted AS (
    SELECT *, lead(adj_close) OVER (PARTITION BY symbol
                                    ORDER BY price_date DESC, row_id ASC NULLS FIRST) AS s
    FROM i_calendar
),
i_peaks AS (
    SELECT *, max(s) OVER (PARTITION BY symbol ORDER BY price_date DESC, row_id ASC NULLS FIRST
                           ROWS BETWEEN 29 PRECEDING AND CURRENT ROW) AS peak_price
    FROM i_shifted
),
i_changes AS (
    SELECT symbol, row_id, price_date AS filingDate, transactionPrice, peak_price,
           CASE WHEN peak_price IS NULL OR peak_price = 0 THEN NULL
                ELSE (peak_price - transactionPrice) / peak_price * 100 END AS pct_change
    FROM i_peaks
    WHERE row_id IS NOT NULL AND transactionPrice IS NOT NULL
),
r_numbered AS (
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
r_starts AS (SELECT symbol, min(date) AS start_date FROM analyst_ratings GROUP BY symbol),
r_peaks AS (
    SELECT p.symbol, CAST(date_trunc('month', p.price_date) AS DATE) AS month,
           max(p.adj_close) AS max_close
    FROM daily_prices p JOIN r_starts s ON p.symbol = s.symbol AND p.price_date >= s.start_date
    WHERE p.price_date < DATE '2025-07-01'
    GROUP BY 1, 2
),
r_joined AS (
    SELECT n.symbol, n.row_id, n.month, k.max_close
    FROM r_numbered n LEFT JOIN r_peaks k ON n.symbol = k.symbol AND n.month = k.month
),
r_nexts AS (
    SELECT *, lead(max_close) OVER (PARTITION BY symbol ORDER BY month, row_id) AS next_close
    FROM r_joined
),
r_changes AS (
    SELECT *, CASE WHEN max_close IS NULL OR next_close IS NULL OR next_close = 0 THEN NULL
                   ELSE (next_close - max_close) / next_close * 100 END AS pct_change
    FROM r_nexts
),
f_starts AS (SELECT symbol, min(date) AS start_date FROM analyst_estimates GROUP BY symbol),
f_per_month AS (
    SELECT p.symbol, CAST(date_trunc('month', p.price_date) AS DATE) AS month, max(p.adj_close) AS max_close
    FROM daily_prices p JOIN f_starts s ON p.symbol = s.symbol AND p.price_date >= s.start_date
    WHERE p.price_date < DATE '2025-07-01' GROUP BY 1, 2
),
f_span AS (
    SELECT symbol, CAST(unnest(generate_series(min(month), max(month), INTERVAL 1 MONTH)) AS DATE) AS month,
           min(month) AS first_month
    FROM f_per_month GROUP BY symbol
),
f_peaks AS (
    SELECT a.symbol, a.month,
           max(b.max_close) FILTER (WHERE b.month <> a.first_month) AS peak
    FROM f_span a LEFT JOIN f_per_month b
      ON a.symbol = b.symbol AND b.month BETWEEN a.month - INTERVAL 1 MONTH AND a.month + INTERVAL 1 MONTH
    GROUP BY a.symbol, a.month
),
f_pairs AS (
    SELECT e.symbol, e.date AS estimate_date, s.date AS statement_date, s.period, s.fillingDate,
           CAST(date_trunc('month', s.fillingDate) AS DATE) AS filing_month
    FROM analyst_estimates e JOIN income_statements s
      ON e.symbol = s.symbol AND date_trunc('month', e.date) = date_trunc('month', s.date)
    WHERE s.revenue IS NOT NULL
),
f_labelled AS (
    SELECT p.*, k.peak,
           lag(k.peak) OVER (PARTITION BY p.symbol ORDER BY p.filing_month DESC, p.estimate_date DESC,
                             p.statement_date DESC, p.fillingDate DESC, p.period) AS later_peak
    FROM f_pairs p LEFT JOIN f_peaks k ON p.symbol = k.symbol AND p.filing_month = k.month
),
f_changes AS (
    SELECT *, CASE WHEN peak IS NULL OR later_peak IS NULL OR later_peak = 0 THEN NULL
                   ELSE (later_peak - peak) / later_peak * 100 END AS pct_change
    FROM f_labelled
),
all_labels AS (
    SELECT 'insider' AS source, symbol, filingDate AS event_date, pct_change, CASE WHEN pct_change > 5 THEN 'Buy' WHEN pct_change <= 5 THEN 'Hold' END AS trend FROM i_changes
    UNION ALL
    SELECT 'rating', symbol, month, pct_change, CASE WHEN pct_change > 5 THEN 'Buy' WHEN pct_change <= 5 THEN 'Hold' END FROM r_changes
    UNION ALL
    SELECT 'estimate', symbol, fillingDate, pct_change, CASE WHEN pct_change > 5 THEN 'Buy' WHEN pct_change <= 5 THEN 'Hold' END FROM f_changes
)
SELECT source, symbol, event_date, pct_change, trend FROM all_labels
