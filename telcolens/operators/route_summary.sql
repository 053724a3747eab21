-- Route entries and distinct route names.
WITH m AS (
    SELECT file_name, line_no, line, regexp_extract(line, '\*\s*MOC\s*=\s*(\S+)\s*\*', 1) AS banner
    FROM switch_dump_lines WHERE starts_with(file_name, 'mml_')
), s AS (
    SELECT file_name, coalesce(min(line_no) FILTER (WHERE banner = 'CNACLD'),
                               min(line_no) FILTER (WHERE contains(line, 'ADD CNACLD'))) AS start
    FROM m GROUP BY file_name
), e AS (
    SELECT s.file_name, s.start, min(m.line_no) FILTER (WHERE m.banner <> '' AND m.banner <> 'CNACLD' AND m.line_no > s.start) AS stop
    FROM s JOIN m ON m.file_name = s.file_name WHERE s.start IS NOT NULL GROUP BY s.file_name, s.start
), r AS (
    SELECT m.file_name AS source_file, regexp_extract(m.line, 'PFX=([^,]*)', 1) AS PFX,
        regexp_extract(m.line, 'RSNAME="([^"]*)"', 1) AS RSNAME
    FROM m JOIN e ON m.file_name = e.file_name
    WHERE m.line_no >= e.start AND (e.stop IS NULL OR m.line_no < e.stop)
      AND contains(m.line, 'ADD CNACLD') AND contains(m.line, 'PFX=')
)
SELECT count(*)::BIGINT AS entries, count(DISTINCT RSNAME)::BIGINT AS route_names FROM r WHERE RSNAME <> ''
