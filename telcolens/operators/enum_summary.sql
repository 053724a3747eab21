-- Per ENUM date: numbers OK, missing from a node, mismatching, total.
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
), s AS (
    SELECT process_date,
        CASE WHEN NOT all_in THEN 'MISSING' WHEN sp <> kp OR kp <> yp THEN 'PATTERN_MISMATCH' ELSE 'OK' END AS status
    FROM g
)
SELECT process_date, count_if(status = 'OK')::BIGINT AS ok, count_if(status = 'MISSING')::BIGINT AS missing,
    count_if(status = 'PATTERN_MISMATCH')::BIGINT AS mismatch, count(*)::BIGINT AS total
FROM s GROUP BY process_date
