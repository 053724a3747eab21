-- MML global titles with their group's origin point code from the same dump.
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
)
SELECT r.gt, r.node, r.gtgnm, r.spc_hex, r.spc_dec,
    CASE WHEN r.spc_dec IS NOT NULL AND r.spc_dec <> 0 THEN r.d || '-' || r.spc_dec ELSE '' END AS spc_pc,
    r.d || '-PC' AS pc_type, grp.opc AS group_opc_dec,
    CASE WHEN grp.opc IS NOT NULL AND grp.opc <> 0 THEN r.d || '-' || grp.opc ELSE '' END AS group_opc_pc,
    r.file_name AS source_file
FROM r LEFT JOIN grp ON grp.source_file = r.file_name AND grp.gtgnm = r.gtgnm
