-- Loaded dates of the subscriber and porting lakes with rows, numbers and files.
SELECT 'subscriber_snapshot' AS table_name, CDRtime AS date, count(*)::BIGINT AS rows,
    count(DISTINCT MSISDN)::BIGINT AS subscribers, count(DISTINCT source_file)::BIGINT AS files
FROM subscriber_snapshot GROUP BY CDRtime
UNION ALL
SELECT 'porting_records', Date, count(*)::BIGINT, count(DISTINCT MSISDN)::BIGINT, count(DISTINCT source_file)::BIGINT
FROM porting_records GROUP BY Date
