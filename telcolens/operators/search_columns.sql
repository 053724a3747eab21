-- Audit-list rows matching 'free to use|^msc' in code, status, node or comment, ignoring case.
WITH c AS (
    SELECT row_no,
        nullif(nullif(trim(a, E' \t\r\n'), ''), '0') AS a, nullif(nullif(trim(b, E' \t\r\n'), ''), '0') AS b,
        nullif(nullif(trim(d, E' \t\r\n'), ''), '0') AS d, nullif(nullif(trim(e, E' \t\r\n'), ''), '0') AS e,
        regexp_replace(nullif(nullif(trim(g, E' \t\r\n'), ''), '0'), '^([0-9]+)\.0$', '\1') AS g,
        nullif(nullif(trim(h, E' \t\r\n'), ''), '0') AS h, nullif(nullif(trim(i, E' \t\r\n'), ''), '0') AS i,
        nullif(nullif(trim(j, E' \t\r\n'), ''), '0') AS j
    FROM audit_grid WHERE row_no <> 0
), l AS (
    SELECT '2-PC' AS list, row_no::BIGINT AS row_no, a AS code, b AS status, NULL::VARCHAR AS node, NULL::VARCHAR AS comment
    FROM c WHERE a IS NOT NULL
    UNION ALL SELECT '3-PC', row_no, d, e, NULL, NULL FROM c WHERE d IS NOT NULL
    UNION ALL SELECT 'GT', row_no, g, h, i, j FROM c WHERE g IS NOT NULL
)
SELECT * FROM l
WHERE coalesce(regexp_matches(code, '(?i)free to use|^msc'), false) OR coalesce(regexp_matches(status, '(?i)free to use|^msc'), false)
   OR coalesce(regexp_matches(node, '(?i)free to use|^msc'), false) OR coalesce(regexp_matches(comment, '(?i)free to use|^msc'), false)
