-- Newest profile of each listed number across all snapshot dates.
WITH k AS (
    SELECT DISTINCT regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS key FROM lookup_keys
), r AS (
    SELECT s.*, row_number() OVER (PARTITION BY s.MSISDN ORDER BY CDRtime DESC, processing_time DESC,
                                   source_file, mscid) AS rk
    FROM subscriber_snapshot s JOIN k ON s.MSISDN = k.key
)
SELECT coalesce(MSISDN, '') AS MSISDN, coalesce(IMSI, '') AS IMSI, coalesce(TICK, '') AS TICK,
    coalesce(PDPCP, '') AS PDPCP, coalesce(CFU, '') AS CFU, coalesce(CFB, '') AS CFB, coalesce(HOLD, '') AS HOLD,
    coalesce(CAW, '') AS CAW, coalesce(EpsAccessRestriction, '') AS EpsAccessRestriction, CDRtime
FROM r WHERE rk = 1
