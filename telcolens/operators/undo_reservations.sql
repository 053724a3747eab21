-- Audit lists after granting the reservation requests and then applying the undo requests.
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
), free AS (
    SELECT * FROM l
    WHERE coalesce(lower(regexp_replace(status, '^\s+|\s+$', '', 'g')) = 'not defined', false)
      AND (list <> 'GT' OR coalesce(contains(lower(regexp_replace(comment, '^\s+|\s+$', '', 'g')), 'free to use'), false)
           OR coalesce(contains(lower(regexp_replace(node, '^\s+|\s+$', '', 'g')), 'free to use'), false))
), first_free AS (
    SELECT list, code, arg_min(status, row_no) AS p_status, arg_min(node, row_no) AS p_node,
        arg_min(comment, row_no) AS p_comment
    FROM free GROUP BY list, code
), valid AS (
    SELECT r.*, f.p_status, f.p_node, f.p_comment FROM reservation_requests r
    JOIN first_free f ON f.list = r.code_type AND f.code = r.code
    WHERE r.action = 'reserve' AND coalesce(r.assigned_name, '') <> ''
), log AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY code_type, code ORDER BY requested_at, request_id) AS rk
                   FROM valid) WHERE rk = 1
), reserved AS (
    SELECT l.list, l.row_no, l.code,
        CASE WHEN log.code IS NULL THEN l.status WHEN l.list = 'GT' THEN 'Reserved'
             ELSE 'Reserved/' || log.assigned_name END AS status,
        CASE WHEN log.code IS NOT NULL AND l.list = 'GT' THEN log.assigned_name ELSE l.node END AS node,
        CASE WHEN log.code IS NOT NULL AND l.list = 'GT' THEN log.comment ELSE l.comment END AS comment
    FROM l LEFT JOIN log ON log.code_type = l.list AND log.code = l.code
), undone AS (
    SELECT log.* FROM log
    WHERE (code_type, code) IN (SELECT code_type, code FROM reservation_requests WHERE action = 'undo')
)
SELECT r.list, r.row_no, r.code,
    CASE WHEN u.code IS NULL THEN r.status ELSE coalesce(u.p_status, 'Not defined') END AS status,
    CASE WHEN u.code IS NOT NULL AND r.list = 'GT' THEN coalesce(u.p_node, '') ELSE r.node END AS node,
    CASE WHEN u.code IS NOT NULL AND r.list = 'GT' THEN coalesce(u.p_comment, '') ELSE r.comment END AS comment
FROM reserved r LEFT JOIN undone u ON u.code_type = r.list AND u.code = r.code
