-- Daily porting counts per competitor and direction with change from the previous listed date.
WITH d AS (
    SELECT Date,
        count_if(Prefix = '2010' AND NPREFIX = 'QPM') AS vi, count_if(Prefix = '2011' AND NPREFIX = 'QPI') AS vo,
        count_if(Prefix = '2012' AND NPREFIX = 'QPM') AS oi, count_if(Prefix = '2011' AND NPREFIX = 'QPE') AS oo,
        count_if(Prefix = '2015' AND NPREFIX = 'QPM') AS wi, count_if(Prefix = '2011' AND NPREFIX = 'QPQ') AS wo
    FROM porting_records WHERE Date BETWEEN DATE '2024-12-11' AND DATE '2025-01-10' GROUP BY Date
), r AS (
    SELECT 'Vodafone' AS operator, 'in' AS direction, Date, vi AS count FROM d
    UNION ALL SELECT 'Vodafone', 'out', Date, vo FROM d
    UNION ALL SELECT 'Orange', 'in', Date, oi FROM d
    UNION ALL SELECT 'Orange', 'out', Date, oo FROM d
    UNION ALL SELECT 'WE', 'in', Date, wi FROM d
    UNION ALL SELECT 'WE', 'out', Date, wo FROM d
)
SELECT operator, direction, Date, count::BIGINT AS count,
    coalesce(count - lag(count) OVER (PARTITION BY operator, direction ORDER BY Date), 0)::BIGINT AS change
FROM r
