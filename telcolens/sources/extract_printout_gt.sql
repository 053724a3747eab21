-- GT to routing case pairs of the printouts' c7gsp sections; the last line wins.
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
gtl AS (
    SELECT file_name, line_no, t[4] AS gt, t[5] AS gtrc FROM s
    WHERE kind = 'gsp' AND len(t) >= 5 AND regexp_matches(t[1], '^\d+$') AND regexp_matches(t[2], '^\d+$')
      AND regexp_matches(t[3], '^\d+$') AND regexp_matches(t[4], '^201179\d{6,}$') AND regexp_matches(t[5], '^\d+$')
), gt AS (
    SELECT file_name, gt, arg_max(gtrc, line_no) AS gtrc, max(line_no) AS line_no FROM gtl GROUP BY file_name, gt
)
SELECT file_name AS source_file, gt, gtrc FROM gt
