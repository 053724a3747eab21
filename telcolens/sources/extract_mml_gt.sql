-- Global-title definitions of the MML dumps (12-digit GTs starting 201179).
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
)
SELECT gt, node, gtgnm, spc_hex, spc_dec,
    CASE WHEN spc_dec IS NOT NULL AND spc_dec <> 0 THEN d || '-' || spc_dec ELSE '' END AS spc_pc,
    d || '-PC' AS pc_type, file_name AS source_file
FROM r
