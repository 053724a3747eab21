-- Subscriber LDIF entries with a dn: the value each keeps per attribute name.
WITH files AS (
    SELECT file_name FROM export_lines
    WHERE (file_name LIKE '%.ldif' OR file_name LIKE '%.ldif.gz')
    GROUP BY file_name
    HAVING NOT (upper(regexp_extract(file_name, '([^/]*)$', 1)) LIKE 'MNP\_%' ESCAPE '\'
             OR upper(regexp_extract(file_name, '([^/]*)$', 1)) LIKE 'MNP.%')
), l AS (
    SELECT e.file_name, e.line_no, regexp_replace(e.line, '\r$', '') AS line
    FROM export_lines e JOIN files f ON e.file_name = f.file_name
), t AS (
    SELECT *, regexp_replace(line, '^\s+|\s+$', '', 'g') = '' AS sep FROM l
), n AS (
    SELECT *, sum(CASE WHEN sep THEN 1 ELSE 0 END) OVER (PARTITION BY file_name ORDER BY line_no) AS entry FROM t
), kv AS (
    SELECT file_name, entry, line_no,
        regexp_replace(split_part(line, ':', 1), '^\s+|\s+$', '', 'g') AS attr,
        regexp_replace(substr(line, strpos(line, ':') + 1), '^\s+|\s+$', '', 'g') AS value
    FROM n WHERE NOT sep AND NOT starts_with(regexp_replace(line, '^\s+', '', 'g'), '#') AND contains(line, ':')
), kept AS (
    SELECT file_name, entry, attr,
        coalesce(CASE WHEN attr = 'EpsIndMappingContextId'
                      THEN arg_max(value, line_no) FILTER (WHERE value IN ('15$2008300586', '15$1008300586')) END,
                 arg_min(value, line_no)) AS value
    FROM kv GROUP BY file_name, entry, attr
), dns AS (
    SELECT file_name, entry, value AS dn,
        row_number() OVER (PARTITION BY file_name ORDER BY entry)::BIGINT AS entry_pos
    FROM kept WHERE attr = 'dn'
)
SELECT d.file_name, d.entry_pos, d.dn, k.attr, k.value
FROM kept k JOIN dns d ON k.file_name = d.file_name AND k.entry = d.entry
WHERE k.attr <> 'dn'
