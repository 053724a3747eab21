-- Actions that make all three ENUM nodes match the numbers provisioned for VoLTE.
WITH stored AS (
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
), status AS (
    SELECT * FROM stored WHERE process_date = (SELECT max(process_date) FROM stored)
), volte AS (
    SELECT DISTINCT MSISDN FROM subscriber_snapshot WHERE CDRtime = DATE '2025-01-10' AND TICK = '215' AND MSISDN <> ''
), numbers AS (
    SELECT msisdn FROM status UNION SELECT MSISDN FROM volte
), held AS (
    SELECT msisdn, 'SIPW' AS node, sipw_pattern AS pattern FROM status WHERE in_sipw
    UNION ALL SELECT msisdn, 'KIPW', kipw_pattern FROM status WHERE in_kipw
    UNION ALL SELECT msisdn, 'YIPW', yipw_pattern FROM status WHERE in_yipw
), votes AS (
    SELECT msisdn, pattern, count(*) AS n FROM held WHERE pattern <> '' GROUP BY msisdn, pattern
), target AS (
    SELECT msisdn, max(pattern) AS pattern FROM votes v
    WHERE n = (SELECT max(n) FROM votes w WHERE w.msisdn = v.msisdn) GROUP BY msisdn HAVING count(*) = 1
), state AS (
    SELECT numbers.msisdn, nodes.node, held.node IS NOT NULL AS has, held.pattern AS pattern, coalesce(target.pattern, '') AS target,
        numbers.msisdn IN (SELECT MSISDN FROM volte) AS volte
    FROM numbers CROSS JOIN (VALUES ('SIPW'), ('KIPW'), ('YIPW')) AS nodes(node)
        LEFT JOIN held ON held.msisdn = numbers.msisdn AND held.node = nodes.node LEFT JOIN target ON target.msisdn = numbers.msisdn
), actions AS (
    SELECT msisdn, node,
        CASE WHEN volte AND NOT has THEN 'add' WHEN volte AND target = '' THEN 'review' WHEN volte AND pattern <> target THEN 'replace'
             WHEN NOT volte AND has AND starts_with(msisdn, '201') THEN 'remove' END AS action,
        CASE WHEN volte THEN target ELSE '' END AS pattern
    FROM state
)
SELECT * FROM actions WHERE action IS NOT NULL
