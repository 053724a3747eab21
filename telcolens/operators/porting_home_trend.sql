-- Daily porting counts of each competitor and the home operator with change from the previous listed date.
WITH codes(operator, own_prefix, code) AS (VALUES ('Vodafone', '2010', 'QPI'), ('Orange', '2012', 'QPE'), ('WE', '2015', 'QPQ')),
p AS (SELECT * FROM porting_records WHERE Date BETWEEN DATE '2024-12-11' AND DATE '2025-01-10'),
flows AS (
    SELECT operator, 'in' AS direction, Date FROM p JOIN codes ON p.Prefix = own_prefix AND NPREFIX = 'QPM'
    UNION ALL SELECT operator, 'out', Date FROM p JOIN codes ON p.Prefix = '2011' AND NPREFIX = code
), counts AS (
    SELECT operator, direction, Date, count(*) AS n FROM flows GROUP BY ALL
    UNION ALL SELECT 'HOME', direction, Date, count(*) FROM flows GROUP BY ALL
), listed AS (
    SELECT * FROM (SELECT operator FROM codes UNION ALL SELECT 'HOME'), (VALUES ('in'), ('out')) v(direction), (SELECT DISTINCT Date FROM p)
)
SELECT operator, direction, Date, coalesce(n, 0)::BIGINT AS count,
    coalesce(coalesce(n, 0) - lag(coalesce(n, 0)) OVER (PARTITION BY operator, direction ORDER BY Date), 0)::BIGINT AS change
FROM listed LEFT JOIN counts USING (operator, direction, Date)
