-- Point code to node name pairs of the printouts' c7spp sections; the last line wins.
WITH files AS (
    SELECT file_name, string_agg(line, chr(10) ORDER BY line_no) AS text
    FROM switch_dump_lines WHERE starts_with(file_name, 'printout_') GROUP BY file_name
), found AS (
    SELECT file_name, 'gsp' AS kind, regexp_extract_all(text, '(?s)<c7gsp;(.*?)END', 1) AS bodies FROM files
    UNION ALL SELECT file_name, 'gcp', regexp_extract_all(text, '(?s)<c7gcp:gtrc=all;(.*?)END', 1) FROM files
    UNION ALL SELECT file_name, 'spp', regexp_extract_all(text, '(?s)<c7spp:sp=all;(.*?)END', 1) FROM files
), texts AS (
    SELECT file_name, kind, generate_subscripts(bodies, 1) AS section, string_split(unnest(bodies), chr(10)) AS body FROM found
), s AS (
    SELECT *, regexp_split_to_array(regexp_replace(line, '^\s+|\s+$', '', 'g'), '\s+') AS t FROM (
        SELECT file_name, kind, section, section * 10000000 + generate_subscripts(body, 1) AS line_no, unnest(body) AS line FROM texts)
),
nd AS (
    SELECT file_name, regexp_extract(regexp_replace(line, '^\s+|\s+$', '', 'g'), '^(\d+-\d+)\s+(?:OWNSP\s+)?(\S+)$', 1) AS pc,
        regexp_extract(regexp_replace(line, '^\s+|\s+$', '', 'g'), '^(\d+-\d+)\s+(?:OWNSP\s+)?(\S+)$', 2) AS node, line_no
    FROM s
    WHERE kind = 'spp' AND NOT (starts_with(ltrim(line), 'CCITT') OR starts_with(ltrim(line), 'SP')
                                OR starts_with(ltrim(line), 'OPERATING') OR trim(line) = 'OWNSP')
      AND regexp_matches(regexp_replace(line, '^\s+|\s+$', '', 'g'), '^(\d+-\d+)\s+(?:OWNSP\s+)?(\S+)$')
), nodes AS (
    SELECT file_name, pc, arg_max(node, line_no) AS node FROM nd GROUP BY file_name, pc
)
SELECT file_name AS source_file, pc, node FROM nodes
