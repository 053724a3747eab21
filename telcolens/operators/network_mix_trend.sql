-- Daily network mix within the trend window as shares of the four classes' sum.
WITH r AS (
    SELECT * FROM subscriber_snapshot WHERE MSISDN IS NOT NULL AND CDRtime >= DATE '2025-01-10' - INTERVAL 7 DAY
), t AS (
    SELECT CDRtime,
        count(DISTINCT MSISDN) FILTER (WHERE length(EpsProfileId) >= 3 AND (EpsProfileId LIKE '3%' OR EpsProfileId LIKE '5%')
                                       AND EpsProfileId = PDPCP) AS f,
        count(DISTINCT MSISDN) FILTER (WHERE TICK = '215') AS v,
        count(DISTINCT MSISDN) FILTER (WHERE TICK IN ('190', '201', '203', '205') AND coalesce(EpsProfileId, '') <> '') AS c4,
        count(DISTINCT MSISDN) FILTER (WHERE TICK IN ('190', '201', '203', '205') AND coalesce(EpsProfileId, '') = '') AS c2
    FROM r GROUP BY CDRtime
), s AS (SELECT *, CASE WHEN f + v + c4 + c2 = 0 THEN 1 ELSE f + v + c4 + c2 END AS d FROM t)
SELECT CDRtime, 100.0 * f / d AS five_g_share, 100.0 * v / d AS volte_share, 100.0 * c4 / d AS cs_4g_share,
    100.0 * c2 / d AS cs_2g3g_share
FROM s
