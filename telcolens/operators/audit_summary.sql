-- Per audit list: codes listed, defined and free.
WITH c AS (
    SELECT row_no,
        nullif(nullif(trim(a, E' \t\r\n'), ''), '0') AS a, nullif(nullif(trim(b, E' \t\r\n'), ''), '0') AS b,
        nullif(nullif(trim(d, E' \t\r\n'), ''), '0') AS d, nullif(nullif(trim(e, E' \t\r\n'), ''), '0') AS e,
        nullif(nullif(trim(g, E' \t\r\n'), ''), '0') AS g, nullif(nullif(trim(h, E' \t\r\n'), ''), '0') AS h,
        nullif(nullif(trim(i, E' \t\r\n'), ''), '0') AS i, nullif(nullif(trim(j, E' \t\r\n'), ''), '0') AS j
    FROM audit_grid WHERE row_no <> 0
), l AS (
    SELECT '2-PC' AS list, lower(b) AS st, NULL AS node, NULL AS comment FROM c WHERE a IS NOT NULL
    UNION ALL SELECT '3-PC', lower(e), NULL, NULL FROM c WHERE d IS NOT NULL
    UNION ALL SELECT 'GT', lower(h), lower(i), lower(j) FROM c WHERE g IS NOT NULL
), n AS (SELECT * FROM (VALUES ('2-PC'), ('3-PC'), ('GT')) v(list))
SELECT n.list, count(l.list)::BIGINT AS total,
    count_if(CASE WHEN n.list = 'GT' THEN coalesce(st = 'defined', false) ELSE NOT coalesce(st = 'not defined', false) END
             AND l.list IS NOT NULL)::BIGINT AS defined,
    count_if(coalesce(st = 'not defined', false) AND (n.list <> 'GT' OR coalesce(comment LIKE '%free to use%', false)
             OR coalesce(node LIKE '%free to use%', false)))::BIGINT AS free
FROM n LEFT JOIN l ON l.list = n.list GROUP BY n.list
