-- Data rows of each run folder's first SIPW, KIPW and YIPW dump: two non-empty, non-null-token fields.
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
