-- Report dates due on 2025-01-10 among the newest 15 snapshot dates.
WITH d AS (SELECT CDRtime AS report_date, max(processing_time) AS loaded FROM subscriber_snapshot GROUP BY 1),
n AS (SELECT * FROM d ORDER BY report_date DESC LIMIT 15),
r AS (
    SELECT n.report_date,
        CASE WHEN n.report_date = DATE '2025-01-10' THEN 'today' WHEN l.report_date IS NULL THEN 'missing'
             WHEN n.loaded > l.generated_at THEN 'stale' END AS reason
    FROM n LEFT JOIN report_log l ON l.report_date = n.report_date
)
SELECT * FROM r WHERE reason IS NOT NULL ORDER BY report_date
