-- VoLTE rows of 2025-01-10 by exclusive failure bucket against the newest ENUM reconciliation.
WITH r AS (
    SELECT coalesce(try_strptime(process_date, '%Y-%m-%d')::DATE, DATE '2025-01-10') AS process_date,
        coalesce(msisdn, '') AS msisdn, coalesce(naptrTxt, '') AS naptrTxt, coalesce(source_file, '') AS source_file
    FROM enum_records
), g AS (
    SELECT process_date, msisdn,
        coalesce(max(naptrTxt) FILTER (WHERE source_file = 'SIPW'), '') AS sp,
        coalesce(max(naptrTxt) FILTER (WHERE source_file = 'KIPW'), '') AS kp,
        coalesce(max(naptrTxt) FILTER (WHERE source_file = 'YIPW'), '') AS yp,
        bool_or(source_file = 'SIPW') AND bool_or(source_file = 'KIPW') AND bool_or(source_file = 'YIPW') AS all_in
    FROM r GROUP BY process_date, msisdn
), st AS (
    SELECT msisdn, CASE WHEN NOT all_in THEN 'MISSING' WHEN sp <> kp OR kp <> yp THEN 'PATTERN_MISMATCH' ELSE 'OK' END AS status
    FROM g WHERE process_date = (SELECT max(process_date) FROM g)
), v AS (
    SELECT CASE WHEN coalesce(s.EpsProfileId, '') = '' THEN 'no_profile'
                WHEN NOT coalesce(s.EpsIndMappingContextId IN ('15$2008300586', '15$1008300586'), false) THEN 'wrong_apn'
                WHEN coalesce(s.IMPI, '') = '' THEN 'no_impi'
                WHEN st.msisdn IS NULL THEN 'not_in_enum'
                WHEN st.status = 'MISSING' THEN 'missing_node'
                WHEN st.status = 'PATTERN_MISMATCH' THEN 'mismatch'
                ELSE 'healthy' END AS b
    FROM subscriber_snapshot s LEFT JOIN st ON s.MSISDN = st.msisdn
    WHERE s.CDRtime = DATE '2025-01-10' AND s.TICK = '215'
), c AS (
    SELECT count(*)::BIGINT AS total,
        count_if(b = 'no_profile')::BIGINT AS no_profile, count_if(b = 'wrong_apn')::BIGINT AS wrong_apn,
        count_if(b = 'no_impi')::BIGINT AS no_impi, count_if(b = 'not_in_enum')::BIGINT AS not_in_enum,
        count_if(b = 'missing_node')::BIGINT AS missing_node, count_if(b = 'mismatch')::BIGINT AS mismatch,
        count_if(b = 'healthy')::BIGINT AS healthy
    FROM v
)
SELECT *, total - no_profile AS with_profile, total - healthy AS unhealthy,
    CASE WHEN total = 0 THEN NULL ELSE ((2000 * healthy + total) // (2 * total)) / 10.0::DOUBLE END AS healthy_pct,
    CASE WHEN total = 0 THEN NULL ELSE ((2000 * (total - healthy) + total) // (2 * total)) / 10.0::DOUBLE END AS unhealthy_pct
FROM c
