-- Numbers per network class on a snapshot date and on the date before it.
WITH r AS (
    SELECT CDRtime, MSISDN, min(CASE
        WHEN coalesce(length(EpsProfileId) >= 3 AND (EpsProfileId LIKE '3%' OR EpsProfileId LIKE '5%') AND EpsProfileId = PDPCP, false) THEN 'a5G'
        WHEN TICK = '215' THEN 'b4G VoLTE'
        WHEN TICK IN ('190', '201', '203', '205') AND coalesce(EpsProfileId, '') <> '' THEN 'c4G'
        WHEN TICK IN ('190', '201', '203', '205') THEN 'd2G/3G' ELSE 'eOther' END)[2:] AS network
    FROM subscriber_snapshot WHERE MSISDN IS NOT NULL GROUP BY CDRtime, MSISDN
), d AS (SELECT CDRtime, lag(CDRtime) OVER (ORDER BY CDRtime) AS previous_date FROM (SELECT DISTINCT CDRtime FROM subscriber_snapshot)),
numbers AS (
    SELECT d.CDRtime, previous_date, MSISDN FROM d JOIN r USING (CDRtime) WHERE previous_date IS NOT NULL
    UNION SELECT d.CDRtime, previous_date, MSISDN FROM d JOIN r ON r.CDRtime = previous_date
)
SELECT n.CDRtime, n.previous_date, coalesce(o.network, 'Absent') AS from_network, coalesce(c.network, 'Absent') AS to_network,
    count(*)::BIGINT AS subscribers
FROM numbers n LEFT JOIN r o ON o.CDRtime = n.previous_date AND o.MSISDN = n.MSISDN
LEFT JOIN r c ON c.CDRtime = n.CDRtime AND c.MSISDN = n.MSISDN
GROUP BY ALL
