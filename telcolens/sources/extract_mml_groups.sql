-- GT groups of the MML dumps with their origin point code; the file's last definition wins.
SELECT file_name AS source_file,
        regexp_replace(regexp_extract(line, '(?i)ADD SCCPGTG.*GTGNM="([^"]*)".*OPC="H''([0-9A-F]+)"', 1), '^\s+|\s+$', '', 'g') AS gtgnm,
        arg_max(('0x' || regexp_extract(line, '(?i)ADD SCCPGTG.*GTGNM="([^"]*)".*OPC="H''([0-9A-F]+)"', 2))::BIGINT, line_no) AS opc
    FROM switch_dump_lines
    WHERE starts_with(file_name, 'mml_') AND regexp_matches(line, '(?i)ADD SCCPGTG.*GTGNM="([^"]*)".*OPC="H''([0-9A-F]+)"')
    GROUP BY 1, 2
