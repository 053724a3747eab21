-- Listed numbers on 2025-01-10 grouped on 12 profile columns with row counts.
WITH k AS (
    SELECT DISTINCT regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS key FROM lookup_keys
)
SELECT coalesce(MSISDN, '') AS MSISDN, coalesce(IMSI, '') AS IMSI, coalesce(TICK, '') AS TICK,
    coalesce(PDPCP, '') AS PDPCP, coalesce(CFU, '') AS CFU, coalesce(CFB, '') AS CFB, coalesce(HOLD, '') AS HOLD,
    coalesce(CAW, '') AS CAW, coalesce(TS11, '') AS TS11, coalesce(TS21, '') AS TS21, coalesce(TS22, '') AS TS22,
    coalesce(EpsAccessRestriction, '') AS EpsAccessRestriction, count(*)::BIGINT AS record_count
FROM subscriber_snapshot s
WHERE CDRtime = DATE '2025-01-10' AND MSISDN IN (SELECT key FROM k)
GROUP BY ALL
