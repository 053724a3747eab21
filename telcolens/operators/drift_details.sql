-- Drift rows: ENUM numbers starting 201 absent from the 2025-01-10 snapshot or not VoLTE there.
WITH r AS (
    SELECT coalesce(try_strptime(process_date, '%Y-%m-%d')::DATE, DATE '2025-01-10') AS process_date,
        coalesce(msisdn, '') AS msisdn, coalesce(source_file, '') AS source_file
    FROM enum_records
), g AS (
    SELECT process_date, msisdn, bool_or(source_file = 'SIPW') AS in_sipw, bool_or(source_file = 'KIPW') AS in_kipw,
        bool_or(source_file = 'YIPW') AS in_yipw
    FROM r GROUP BY process_date, msisdn
), e AS (SELECT * FROM g WHERE process_date = (SELECT max(process_date) FROM g) AND msisdn LIKE '201%')
SELECT e.msisdn, CASE WHEN s.MSISDN IS NULL THEN 'Not in UDC' ELSE coalesce(s.TICK, '') END AS tick,
    CASE WHEN in_sipw THEN 'Y' ELSE 'N' END AS sipw, CASE WHEN in_kipw THEN 'Y' ELSE 'N' END AS kipw,
    CASE WHEN in_yipw THEN 'Y' ELSE 'N' END AS yipw
FROM e LEFT JOIN (SELECT MSISDN, TICK FROM subscriber_snapshot WHERE CDRtime = DATE '2025-01-10') s ON s.MSISDN = e.msisdn
WHERE s.MSISDN IS NULL OR coalesce(s.TICK, '') <> '215'
