-- Codes free for reservation in the audit sheet's lists.
WITH c AS (
    SELECT row_no,
        nullif(nullif(trim(a, E' \t\r\n'), ''), '0') AS a, nullif(nullif(trim(b, E' \t\r\n'), ''), '0') AS b,
        nullif(nullif(trim(d, E' \t\r\n'), ''), '0') AS d, nullif(nullif(trim(e, E' \t\r\n'), ''), '0') AS e,
        regexp_replace(nullif(nullif(trim(g, E' \t\r\n'), ''), '0'), '^([0-9]+)\.0$', '\1') AS g,
        nullif(nullif(trim(h, E' \t\r\n'), ''), '0') AS h, nullif(nullif(trim(i, E' \t\r\n'), ''), '0') AS i,
        nullif(nullif(trim(j, E' \t\r\n'), ''), '0') AS j
    FROM audit_grid WHERE row_no <> 0
)
SELECT '2-PC' AS list, row_no::BIGINT AS row_no, a AS code FROM c WHERE a IS NOT NULL AND lower(b) = 'not defined'
UNION ALL SELECT '3-PC', row_no, d FROM c WHERE d IS NOT NULL AND lower(e) = 'not defined'
UNION ALL SELECT 'GT', row_no, g FROM c WHERE g IS NOT NULL AND lower(h) = 'not defined'
    AND (coalesce(lower(j) LIKE '%free to use%', false) OR coalesce(lower(i) LIKE '%free to use%', false))
