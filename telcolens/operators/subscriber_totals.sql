-- Whole-lake subscriber totals as metric rows.
SELECT 'Total Records' AS Metric, count(*)::BIGINT AS Value FROM subscriber_snapshot
UNION ALL SELECT 'Unique Subscribers', count(DISTINCT MSISDN)::BIGINT FROM subscriber_snapshot
UNION ALL SELECT 'Dates', count(DISTINCT CDRtime)::BIGINT FROM subscriber_snapshot
UNION ALL SELECT 'VoLTE Users', count(DISTINCT MSISDN)::BIGINT FROM subscriber_snapshot WHERE TICK = '215'
UNION ALL SELECT 'VoWiFi Users', count(DISTINCT MSISDN)::BIGINT FROM subscriber_snapshot WHERE EpsAccessRestriction = '0'
