-- The side-by-side audit sheet rebuilt from its lists, with a status class per list cell.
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
), k AS (
    SELECT *, row_number() OVER (PARTITION BY list ORDER BY row_no) AS k FROM l
), rows AS (SELECT DISTINCT k FROM k)
SELECT rows.k::BIGINT AS row,
    p2.code AS pc2, p2.status AS pc2_status,
    CASE WHEN p2.k IS NULL THEN NULL WHEN contains(lower(coalesce(p2.status, '')), 'reserved') THEN 'reserved'
         WHEN contains(lower(coalesce(p2.status, '')), 'not defined') THEN 'not defined' ELSE 'defined' END AS pc2_class,
    p3.code AS pc3, p3.status AS pc3_status,
    CASE WHEN p3.k IS NULL THEN NULL WHEN contains(lower(coalesce(p3.status, '')), 'reserved') THEN 'reserved'
         WHEN contains(lower(coalesce(p3.status, '')), 'not defined') THEN 'not defined' ELSE 'defined' END AS pc3_class,
    gt.code AS gt, gt.status AS gt_status, gt.node AS gt_node, gt.comment AS gt_comment,
    CASE WHEN gt.k IS NULL THEN NULL WHEN contains(lower(coalesce(gt.status, '')), 'reserved') THEN 'reserved'
         WHEN contains(lower(coalesce(gt.status, '')), 'not defined') THEN 'not defined'
         WHEN contains(lower(coalesce(gt.status, '')), 'defined') THEN 'defined' ELSE '' END AS gt_class
FROM rows
LEFT JOIN k p2 ON p2.list = '2-PC' AND p2.k = rows.k
LEFT JOIN k p3 ON p3.list = '3-PC' AND p3.k = rows.k
LEFT JOIN k gt ON gt.list = 'GT' AND gt.k = rows.k
ORDER BY row
