-- Per listed number: original operator, latest porting status and date, newest TICK and PDPCP.
WITH k AS (SELECT DISTINCT k AS key FROM (
        SELECT regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS k FROM lookup_keys) WHERE k <> ''),
p AS (
    SELECT MSISDN, NPREFIX, Date, row_number() OVER (PARTITION BY MSISDN ORDER BY Date DESC, processing_time DESC,
                                                        source_file) AS rk
    FROM porting_records WHERE MSISDN IN (SELECT key FROM k)
), s AS (
    SELECT MSISDN, coalesce(TICK, '') AS TICK, coalesce(PDPCP, '') AS PDPCP, CDRtime,
        row_number() OVER (PARTITION BY MSISDN ORDER BY CDRtime DESC, processing_time DESC, source_file, mscid) AS rk
    FROM subscriber_snapshot WHERE MSISDN IN (SELECT key FROM k)
)
SELECT k.key AS msisdn,
    CASE left(k.key, 4) WHEN '2010' THEN 'Vodafone' WHEN '2011' THEN 'HOME' WHEN '2012' THEN 'Orange'
         WHEN '2015' THEN 'WE' ELSE 'Unknown' END AS original_operator,
    CASE WHEN p.MSISDN IS NULL THEN 'Not Ported' WHEN p.NPREFIX = 'QPM' THEN 'Ported IN to HOME'
         WHEN p.NPREFIX = 'QPI' THEN 'Ported OUT to Vodafone' WHEN p.NPREFIX = 'QPE' THEN 'Ported OUT to Orange'
         WHEN p.NPREFIX = 'QPQ' THEN 'Ported OUT to WE' ELSE p.NPREFIX END AS porting_status,
    p.Date AS porting_date, s.TICK, s.PDPCP, s.CDRtime AS profile_date
FROM k LEFT JOIN p ON p.MSISDN = k.key AND p.rk = 1 LEFT JOIN s ON s.MSISDN = k.key AND s.rk = 1
