-- Failing VoLTE rows of 2025-01-10 (not healthy on ladder A) with directory issue and ENUM status.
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
), st AS (
    SELECT msisdn, i1, i2, i3,
        CASE WHEN NOT (i1 AND i2 AND i3) THEN 'MISSING' WHEN sp <> kp OR kp <> yp THEN 'PATTERN_MISMATCH' ELSE 'OK' END AS status
    FROM g WHERE process_date = (SELECT max(process_date) FROM g)
), v AS (
    SELECT s.*, st.msisdn AS e, st.status, st.i1, st.i2, st.i3,
        coalesce(s.EpsProfileId, '') = '' AS np,
        NOT coalesce(s.EpsIndMappingContextId IN ('15$2008300586', '15$1008300586'), false) AS ba,
        coalesce(s.IMPI, '') = '' AS ni
    FROM subscriber_snapshot s LEFT JOIN st ON s.MSISDN = st.msisdn
    WHERE s.CDRtime = DATE '2025-01-10' AND s.TICK = '215'
)
SELECT MSISDN, coalesce(IMSI, '') AS IMSI, coalesce(EpsProfileId, '') AS EpsProfileId,
    coalesce(EpsIndMappingContextId, '') AS EpsIndMappingContextId, coalesce(IMPI, '') AS IMPI,
    CASE WHEN np THEN 'No EPS Profile' WHEN ba THEN 'Wrong APN Mapping' WHEN ni THEN 'No IMS Identity' ELSE '-' END AS udc_issue,
    CASE WHEN e IS NULL THEN 'N/A' WHEN i1 THEN 'Y' ELSE 'N' END AS sipw,
    CASE WHEN e IS NULL THEN 'N/A' WHEN i2 THEN 'Y' ELSE 'N' END AS kipw,
    CASE WHEN e IS NULL THEN 'N/A' WHEN i3 THEN 'Y' ELSE 'N' END AS yipw,
    CASE WHEN e IS NULL THEN 'Not in IPW' WHEN status = 'MISSING' THEN 'Missing from Node(s)'
         WHEN status = 'PATTERN_MISMATCH' THEN 'NAPTR Mismatch' ELSE 'OK' END AS ipw_status
FROM v
WHERE np OR ba OR ni OR e IS NULL OR status <> 'OK'
ORDER BY MSISDN, source_file, mscid
LIMIT 100000
