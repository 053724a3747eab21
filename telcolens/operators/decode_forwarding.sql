-- Forwarding-number lines of subscriber exports, decoded.
WITH files AS (
    SELECT file_name FROM export_lines
    WHERE (file_name LIKE '%.ldif' OR file_name LIKE '%.ldif.gz')
    GROUP BY file_name
    HAVING NOT (upper(regexp_extract(file_name, '([^/]*)$', 1)) LIKE 'MNP\_%' ESCAPE '\'
             OR upper(regexp_extract(file_name, '([^/]*)$', 1)) LIKE 'MNP.%')
), l AS (
    SELECT e.file_name, e.line_no, regexp_replace(e.line, '\r$', '') AS line
    FROM export_lines e JOIN files f ON e.file_name = f.file_name
), d AS (
    SELECT file_name, line_no, split_part(line, ':', 1) AS attr,
        regexp_replace(regexp_replace(substr(line, strpos(line, ':') + 1), '^\s+|\s+$', '', 'g'), '^:\s*', '') AS raw
    FROM l WHERE contains(line, ':')
)
SELECT file_name, line_no, attr, raw, CASE WHEN (raw <> '' AND regexp_matches(raw, '^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$')) THEN nullif(regexp_replace(substr(lower(hex(from_base64(raw))), 3), '(.)(.)', '\2\1', 'g'), '') END AS decoded FROM d
WHERE attr IN ('CFUT10FNUM', 'CFBTS10FNUM', 'CFNRCTS10FNUM', 'CFNRYTS10FNUM', 'DCFTS10FNUM')
