-- LDIF files of the landing line table with kind, file date, size and whether the 2025-01-11 run loads them.
WITH f AS (
    SELECT file_name, sum(octet_length(line::BLOB) + 1)::BIGINT AS bytes FROM export_lines
    WHERE file_name LIKE '%.ldif' OR file_name LIKE '%.ldif.gz' GROUP BY file_name
), n AS (
    SELECT *, regexp_extract(file_name, '([^/]*)$', 1) AS base FROM f
), d AS (
    SELECT *, upper(base) LIKE 'MNP\_%' ESCAPE '\' OR upper(base) LIKE 'MNP.%' AS porting,
        try_strptime(nullif(regexp_extract(base, '([0-9]{8})', 1), ''), '%Y%m%d')::DATE AS dated FROM n
)
SELECT file_name AS path, CASE WHEN porting THEN 'porting' ELSE 'subscriber' END AS kind,
    CASE WHEN porting THEN dated ELSE coalesce(dated, DATE '2025-01-11') END AS file_date, bytes,
    CASE WHEN porting THEN upper(base) LIKE 'MNP\_%' ESCAPE '\' AND dated IS NOT NULL AND bytes >= 100
         ELSE base LIKE '%20250111%' END AS usable
FROM d
