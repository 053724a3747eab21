-- Rows, numbers and date range of the lake and of its serving table (NULL text as '').
SELECT 'lake' AS table_name, count(*)::BIGINT AS rows, count(DISTINCT MSISDN)::BIGINT AS subscribers,
    min(CDRtime) AS min_date, max(CDRtime) AS max_date FROM subscriber_snapshot
UNION ALL
SELECT 'serving', count(*)::BIGINT, count(DISTINCT coalesce(MSISDN, ''))::BIGINT, min(CDRtime), max(CDRtime)
FROM subscriber_snapshot
