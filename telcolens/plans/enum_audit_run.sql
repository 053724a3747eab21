-- ENUM audit run: the node dumps of every run folder reconciled per date and number.
WITH rec AS (
WITH files AS (
    SELECT DISTINCT file_name,
        regexp_extract(file_name, '^(.*)/[^/]*$', 1) AS folder,
        CASE WHEN file_name LIKE '%SIPW.txt' THEN 'SIPW' WHEN file_name LIKE '%KIPW.txt' THEN 'KIPW'
             WHEN file_name LIKE '%YIPW.txt' THEN 'YIPW' END AS node
    FROM enum_dump_lines
), chosen AS (
    SELECT folder, node, min(file_name) AS file_name FROM files WHERE node IS NOT NULL GROUP BY folder, node
), r AS (
    SELECT c.node,
        try_strptime(nullif(regexp_extract(regexp_extract(c.file_name, '([^/]*)$', 1), '([0-9]{8})', 1), ''),
                     '%Y%m%d')::DATE AS process_date,
        string_split(l.line, chr(9)) AS f
    FROM enum_dump_lines l JOIN chosen c ON l.file_name = c.file_name
    WHERE l.line_no <> 1
)
SELECT process_date, f[1] AS msisdn, f[2] AS naptrTxt, node AS source_file FROM r
WHERE len(f) = 2
  AND f[1] NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A')
  AND f[2] NOT IN ('', 'NA', 'N/A', 'NULL', 'null', 'NaN', 'nan', 'None', 'n/a', '<NA>', '#N/A')
  AND f[1] <> 'enumDn'
), g AS (
    SELECT process_date, msisdn,
        coalesce(max(naptrTxt) FILTER (WHERE source_file = 'SIPW'), '') AS sipw_pattern,
        coalesce(max(naptrTxt) FILTER (WHERE source_file = 'KIPW'), '') AS kipw_pattern,
        coalesce(max(naptrTxt) FILTER (WHERE source_file = 'YIPW'), '') AS yipw_pattern,
        bool_or(source_file = 'SIPW') AS in_sipw, bool_or(source_file = 'KIPW') AS in_kipw,
        bool_or(source_file = 'YIPW') AS in_yipw
    FROM rec GROUP BY process_date, msisdn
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
