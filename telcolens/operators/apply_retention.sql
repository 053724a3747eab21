-- Dates kept on 2025-01-10: 7 days of snapshots, 30 of porting, 15 of reports (boundary day kept).
SELECT 'subscriber_snapshot' AS table_name, CDRtime AS date, count(*)::BIGINT AS rows,
    CDRtime >= DATE '2025-01-10' - INTERVAL 7 DAY AS kept FROM subscriber_snapshot GROUP BY CDRtime
UNION ALL SELECT 'porting_records', Date, count(*)::BIGINT, Date >= DATE '2025-01-10' - INTERVAL 30 DAY
FROM porting_records GROUP BY Date
UNION ALL SELECT 'report_log', report_date, count(*)::BIGINT, report_date >= DATE '2025-01-10' - INTERVAL 15 DAY
FROM report_log GROUP BY report_date
