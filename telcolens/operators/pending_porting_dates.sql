-- Dates of usable porting landing files (run 2025-01-11) not yet in the porting lake.
WITH f AS (
    SELECT file_name, regexp_extract(file_name, '([^/]*)$', 1) AS base, sum(octet_length(line::BLOB) + 1) AS bytes
    FROM export_lines WHERE file_name LIKE '%.ldif' OR file_name LIKE '%.ldif.gz' GROUP BY file_name
), u AS (
    SELECT try_strptime(nullif(regexp_extract(base, '([0-9]{8})', 1), ''), '%Y%m%d')::DATE AS file_date
    FROM f WHERE upper(base) LIKE 'MNP\_%' ESCAPE '\' AND bytes >= 100
)
SELECT file_date, count(*)::BIGINT AS files FROM u
WHERE file_date IS NOT NULL AND file_date NOT IN (SELECT DISTINCT Date FROM porting_records)
GROUP BY file_date ORDER BY file_date
