-- Three-way GT reconciliation of audit sheet, MML dumps and printouts, sorted by GT.
WITH g AS (
    SELECT file_name, line_no,
        regexp_replace(regexp_extract(line, 'ADD SCCPGT:GTNM="([^"]*)".*?ADDR=K''([^,]*).*?GTGNM="([^"]*)\"', 2), '^\s+|\s+$', '', 'g') AS gt,
        regexp_replace(regexp_extract(line, 'ADD SCCPGT:GTNM="([^"]*)".*?ADDR=K''([^,]*).*?GTGNM="([^"]*)\"', 1), '^\s+|\s+$', '', 'g') AS node,
        regexp_replace(regexp_extract(line, 'ADD SCCPGT:GTNM="([^"]*)".*?ADDR=K''([^,]*).*?GTGNM="([^"]*)\"', 3), '^\s+|\s+$', '', 'g') AS gtgnm,
        regexp_extract(regexp_extract(line, '^(.*?)GTGNM=', 1), '(SPC="H''[0-9A-Fa-f]+")', 1) AS spc_hex,
        nullif(regexp_extract(regexp_extract(line, '^(.*?)GTGNM=', 1), 'SPC="H''([0-9A-Fa-f]+)"', 1), '') AS spc_hexdigits
    FROM switch_dump_lines
    WHERE starts_with(file_name, 'mml_') AND regexp_matches(line, 'ADD SCCPGT:GTNM="([^"]*)".*?ADDR=K''([^,]*).*?GTGNM="([^"]*)\"')
), r AS (
    SELECT *, ('0x' || spc_hexdigits)::BIGINT AS spc_dec,
        CASE WHEN upper(substr(node, 2, 1)) IN ('B', 'R') THEN '3' ELSE '2' END AS d
    FROM g WHERE regexp_matches(gt, '^201179[0-9]{6}$')
), grp AS (
    SELECT file_name AS source_file,
        regexp_replace(regexp_extract(line, '(?i)ADD SCCPGTG.*GTGNM="([^"]*)".*OPC="H''([0-9A-F]+)"', 1), '^\s+|\s+$', '', 'g') AS gtgnm,
        arg_max(('0x' || regexp_extract(line, '(?i)ADD SCCPGTG.*GTGNM="([^"]*)".*OPC="H''([0-9A-F]+)"', 2))::BIGINT, line_no) AS opc
    FROM switch_dump_lines
    WHERE starts_with(file_name, 'mml_') AND regexp_matches(line, '(?i)ADD SCCPGTG.*GTGNM="([^"]*)".*OPC="H''([0-9A-F]+)"')
    GROUP BY 1, 2
),
files AS (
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
),
res AS (
    SELECT gt.file_name, gt.line_no, gt.gt, gt.gtrc, coalesce(routes.pc, '') AS pc, coalesce(nodes.node, '') AS node
    FROM gt LEFT JOIN routes ON routes.file_name = gt.file_name AND routes.gtrc = gt.gtrc
            LEFT JOIN nodes ON nodes.file_name = gt.file_name AND nodes.pc = routes.pc
),
ac AS (
    SELECT row_no,
        regexp_replace(nullif(nullif(trim(g, E' \t\r\n'), ''), '0'), '^([0-9]+)\.0$', '\1') AS code,
        nullif(nullif(trim(h, E' \t\r\n'), ''), '0') AS status, nullif(nullif(trim(i, E' \t\r\n'), ''), '0') AS node,
        nullif(nullif(trim(j, E' \t\r\n'), ''), '0') AS comment
    FROM audit_grid WHERE row_no <> 0
), allsrc AS (
    SELECT code AS gt, 'csv' AS src, '' AS f, row_no AS l, '' AS p, coalesce(node, '') AS node,
        coalesce(status, '') AS status, coalesce(comment, '') AS comment, '' AS pc
    FROM ac WHERE code IS NOT NULL
    UNION ALL SELECT r.gt, 'huawei', r.file_name, r.line_no, '', coalesce(r.node, ''), '', '', '' FROM r
    UNION ALL SELECT res.gt, 'ericsson', res.file_name, res.line_no, res.pc, coalesce(res.node, ''), '', '', res.pc FROM res
), firsts AS (
    SELECT gt,
        bool_or(src = 'csv') AS in_csv, bool_or(src = 'huawei') AS in_hw, bool_or(src = 'ericsson') AS in_er,
        arg_min(node, struct_pack(f := f, l := l, p := p)) FILTER (WHERE src = 'csv') AS csv_node,
        arg_min(status, struct_pack(f := f, l := l, p := p)) FILTER (WHERE src = 'csv') AS csv_status,
        arg_min(comment, struct_pack(f := f, l := l, p := p)) FILTER (WHERE src = 'csv') AS csv_comment,
        arg_min(node, struct_pack(f := f, l := l, p := p)) FILTER (WHERE src = 'huawei') AS huawei_node,
        arg_min(node, struct_pack(f := f, l := l, p := p)) FILTER (WHERE src = 'ericsson') AS ericsson_node,
        arg_min(pc, struct_pack(f := f, l := l, p := p)) FILTER (WHERE src = 'ericsson') AS ericsson_pc
    FROM allsrc GROUP BY gt
), recon AS (
    SELECT gt,
        CASE WHEN in_csv THEN 'Yes' ELSE 'No' END AS in_csv, CASE WHEN in_hw THEN 'Yes' ELSE 'No' END AS in_huawei,
        CASE WHEN in_er THEN 'Yes' ELSE 'No' END AS in_ericsson,
        coalesce(csv_node, '') AS csv_node, coalesce(csv_status, '') AS csv_status, coalesce(csv_comment, '') AS csv_comment,
        coalesce(huawei_node, '') AS huawei_node, coalesce(ericsson_node, '') AS ericsson_node,
        coalesce(ericsson_pc, '') AS ericsson_pc,
        coalesce(nullif(concat_ws('; ',
            CASE WHEN NOT in_csv THEN 'Missing in Audit CSV' END, CASE WHEN NOT in_hw THEN 'Missing in Huawei' END,
            CASE WHEN NOT in_er THEN 'Missing in Ericsson' END,
            CASE WHEN len(list_distinct(list_filter([
                upper(regexp_replace(coalesce(csv_node, ''), '^\s+|\s+$', '', 'g')),
                upper(regexp_replace(coalesce(huawei_node, ''), '^\s+|\s+$', '', 'g')),
                upper(regexp_replace(coalesce(ericsson_node, ''), '^\s+|\s+$', '', 'g'))], lambda x: x <> ''))) > 1
                 THEN 'Node name mismatch' END), ''), 'OK') AS audit_result
    FROM firsts
)
SELECT * FROM recon ORDER BY gt
