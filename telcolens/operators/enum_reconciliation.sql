-- Per date and number: greatest pattern per node, presence, status and missing nodes.
WITH r AS (
    SELECT coalesce(try_strptime(process_date, '%Y-%m-%d')::DATE, DATE '2025-01-10') AS process_date,
        coalesce(msisdn, '') AS msisdn, coalesce(naptrTxt, '') AS naptrTxt, coalesce(source_file, '') AS source_file
    FROM enum_records
), g AS (
    SELECT process_date, msisdn,
        coalesce(max(naptrTxt) FILTER (WHERE source_file = 'SIPW'), '') AS sipw_pattern,
        coalesce(max(naptrTxt) FILTER (WHERE source_file = 'KIPW'), '') AS kipw_pattern,
        coalesce(max(naptrTxt) FILTER (WHERE source_file = 'YIPW'), '') AS yipw_pattern,
        bool_or(source_file = 'SIPW') AS in_sipw, bool_or(source_file = 'KIPW') AS in_kipw,
        bool_or(source_file = 'YIPW') AS in_yipw
    FROM r GROUP BY process_date, msisdn
)
SELECT *,
    CASE WHEN NOT (in_sipw AND in_kipw AND in_yipw) THEN 'MISSING'
         WHEN sipw_pattern <> kipw_pattern OR kipw_pattern <> yipw_pattern THEN 'PATTERN_MISMATCH'
         ELSE 'OK' END AS status,
    CASE WHEN NOT (in_sipw OR in_kipw OR in_yipw) THEN 'Missing from all 3'
         WHEN NOT (in_sipw AND in_kipw AND in_yipw) THEN 'Missing from ' || concat_ws(', ',
             CASE WHEN NOT in_sipw THEN 'SIPW' END, CASE WHEN NOT in_kipw THEN 'KIPW' END,
             CASE WHEN NOT in_yipw THEN 'YIPW' END)
         ELSE '' END AS missing_from
FROM g
