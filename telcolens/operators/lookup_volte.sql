-- VoLTE check of number 201100000003 on 2025-01-10 against the newest ENUM reconciliation.
WITH r AS (
    SELECT coalesce(try_strptime(process_date, '%Y-%m-%d')::DATE, DATE '2025-01-10') AS process_date,
        coalesce(msisdn, '') AS msisdn, coalesce(naptrTxt, '') AS naptrTxt, coalesce(source_file, '') AS source_file
    FROM enum_records
), g AS (
    SELECT process_date, msisdn,
        coalesce(max(naptrTxt) FILTER (WHERE source_file = 'SIPW'), '') AS sp,
        coalesce(max(naptrTxt) FILTER (WHERE source_file = 'KIPW'), '') AS kp,
        coalesce(max(naptrTxt) FILTER (WHERE source_file = 'YIPW'), '') AS yp,
        bool_or(source_file = 'SIPW') AS i1, bool_or(source_file = 'KIPW') AS i2, bool_or(source_file = 'YIPW') AS i3
    FROM r GROUP BY process_date, msisdn
), e AS (
    SELECT *, CASE WHEN NOT (i1 AND i2 AND i3) THEN 'MISSING' WHEN sp <> kp OR kp <> yp THEN 'PATTERN_MISMATCH'
                   ELSE 'OK' END AS status
    FROM g WHERE process_date = (SELECT max(process_date) FROM g) AND msisdn = '201100000003'
), d AS (
    SELECT * FROM subscriber_snapshot WHERE CDRtime = DATE '2025-01-10' AND MSISDN = '201100000003'
    ORDER BY source_file, mscid LIMIT 1
)
SELECT '201100000003' AS msisdn, d.MSISDN IS NOT NULL AS in_udc,
    coalesce(d.TICK = '215', false) AS tick_ok, coalesce(d.EpsProfileId, '') <> '' AS profile_ok,
    coalesce(d.EpsIndMappingContextId IN ('15$2008300586', '15$1008300586'), false) AS apn_ok,
    coalesce(d.IMPI, '') <> '' AS impi_ok,
    CASE WHEN coalesce(e.i1, false) THEN 'Present' ELSE 'Missing' END AS sipw,
    CASE WHEN coalesce(e.i2, false) THEN 'Present' ELSE 'Missing' END AS kipw,
    CASE WHEN coalesce(e.i3, false) THEN 'Present' ELSE 'Missing' END AS yipw,
    coalesce(e.status, '') AS status, coalesce(e.sp, '') AS sipw_pattern, coalesce(e.kp, '') AS kipw_pattern,
    coalesce(e.yp, '') AS yipw_pattern
FROM (SELECT 1) one LEFT JOIN d ON true LEFT JOIN e ON true
