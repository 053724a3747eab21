-- Dated porting detail rows of the usable porting files.
WITH parsed AS (
WITH files AS (
    SELECT file_name FROM export_lines
    WHERE file_name LIKE '%.ldif' OR file_name LIKE '%.ldif.gz'
    GROUP BY file_name
    HAVING upper(regexp_extract(file_name, '([^/]*)$', 1)) LIKE 'MNP\_%' ESCAPE '\'
        OR upper(regexp_extract(file_name, '([^/]*)$', 1)) LIKE 'MNP.%'
), l AS (
    SELECT e.file_name, e.line_no, e.line,
        sum(CASE WHEN e.line = '' THEN 1 ELSE 0 END) OVER (PARTITION BY e.file_name ORDER BY e.line_no) AS entry
    FROM export_lines e JOIN files f ON e.file_name = f.file_name
), kv AS (
    SELECT file_name, entry, line_no,
        regexp_replace(CASE WHEN contains(line, '::') THEN split_part(line, '::', 1) ELSE split_part(line, ':', 1) END,
                       '^\s+|\s+$', '', 'g') AS attr,
        CASE WHEN contains(line, '::')
             THEN rtrim(regexp_replace(substr(line, strpos(line, '::') + 2), '^\s+|\s+$', '', 'g'), '=')
             ELSE regexp_replace(substr(line, strpos(line, ':') + 1), '^\s+|\s+$', '', 'g') END AS value
    FROM l WHERE line <> '' AND NOT starts_with(line, '#') AND contains(line, ':')
), e AS (
    SELECT file_name, entry,
        arg_max(value, line_no) FILTER (WHERE attr = 'MSISDN') AS MSISDN,
        arg_max(value, line_no) FILTER (WHERE attr = 'NPREFIX') AS NPREFIX,
        arg_max(value, line_no) FILTER (WHERE attr = 'SUBSTYPE') AS SUBSTYPE,
        bool_or(attr = 'MSISDN') AS has_msisdn
    FROM kv GROUP BY file_name, entry
)
SELECT file_name, row_number() OVER (PARTITION BY file_name ORDER BY entry)::BIGINT AS entry_pos, MSISDN, NPREFIX, SUBSTYPE
FROM e WHERE has_msisdn
), usable AS (
    SELECT file_name, try_strptime(nullif(regexp_extract(regexp_extract(file_name, '([^/]*)$', 1), '([0-9]{8})', 1), ''),
                             '%Y%m%d')::DATE AS file_date
    FROM export_lines
    WHERE file_name LIKE '%.ldif' OR file_name LIKE '%.ldif.gz'
    GROUP BY file_name
    HAVING upper(regexp_extract(file_name, '([^/]*)$', 1)) LIKE 'MNP\_%' ESCAPE '\'
       AND sum(octet_length(line::BLOB) + 1) >= 100
       AND file_date IS NOT NULL
)
SELECT u.file_date AS Date, p.MSISDN, left(p.MSISDN, 4) AS Prefix, p.NPREFIX, coalesce(p.SUBSTYPE, '') AS SUBSTYPE,
    p.file_name AS source_file
FROM parsed p JOIN usable u ON p.file_name = u.file_name
WHERE length(p.MSISDN) >= 4 AND coalesce(p.NPREFIX, '') <> ''
