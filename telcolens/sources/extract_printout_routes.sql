-- Distinct routing case and point code pairs of the printouts' c7gcp sections, both layouts.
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
g1 AS (
    SELECT *, starts_with(ltrim(line), 'GTRC') AND (contains(line, 'PSP') OR contains(line, 'PRIO')) AS hdr,
        CASE WHEN starts_with(ltrim(line), 'GTRC') AND contains(line, 'PSP') THEN 1
             WHEN starts_with(ltrim(line), 'GTRC') AND contains(line, 'PRIO') THEN 2 END AS hdr_layout
    FROM s WHERE kind = 'gcp'
), g2 AS (
    SELECT *, coalesce(last_value(hdr_layout IGNORE NULLS) OVER (PARTITION BY file_name, section ORDER BY line_no
                       ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW), 1) AS layout
    FROM g1
), g3 AS (
    SELECT *, len(t) = 4 AND regexp_matches(t[1], '^\d+$') AND regexp_matches(t[2], '^\d+$')
              AND regexp_matches(t[3], '^\d+$') AND regexp_matches(t[4], '^\d+-\d+') AS four,
              len(t) = 3 AND regexp_matches(t[1], '^\d+$') AND regexp_matches(t[2], '^\d+$')
              AND regexp_matches(t[3], '^\d+-\d+') AS three
    FROM g2 WHERE NOT hdr
), g4 AS (
    SELECT *, last_value(CASE WHEN layout = 2 AND four THEN t[1] END IGNORE NULLS) OVER (
              PARTITION BY file_name, section ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS case2
    FROM g3
), routes AS (
    SELECT DISTINCT file_name, gtrc, pc FROM (
        SELECT file_name, t[1] AS gtrc, unnest(list_filter(t, lambda x: regexp_matches(x, '^\d+-\d+'))) AS pc
        FROM g4 WHERE layout = 1 AND len(t) >= 4 AND regexp_matches(t[1], '^\d+$')
        UNION ALL
        SELECT file_name, CASE WHEN four THEN t[1] ELSE case2 END, CASE WHEN four THEN t[4] ELSE t[3] END
        FROM g4 WHERE layout = 2 AND (four OR three)
    ) WHERE gtrc IS NOT NULL
)
SELECT file_name AS source_file, gtrc, pc FROM routes
