-- Day-over-day changes of the main trend counts (first date 0).
WITH r AS (
    SELECT CDRtime, MSISDN, coalesce(TICK = '215', false) AS volte,
        coalesce(TICK = '215', false) AND coalesce(EpsProfileId, '') <> ''
            AND coalesce(EpsIndMappingContextId IN ('15$2008300586', '15$1008300586'), false)
            AND coalesce(IMPI, '') <> '' AS healthy, *
    FROM subscriber_snapshot WHERE MSISDN IS NOT NULL AND CDRtime >= DATE '2025-01-10' - INTERVAL 7 DAY
), t AS (
    SELECT CDRtime, count(DISTINCT MSISDN) AS total, count(DISTINCT MSISDN) FILTER (WHERE volte) AS volte,
        count(DISTINCT MSISDN) FILTER (WHERE EpsAccessRestriction = '0') AS vowifi,
        count(DISTINCT MSISDN) FILTER (WHERE length(EpsProfileId) >= 3 AND (EpsProfileId LIKE '3%' OR EpsProfileId LIKE '5%')
                                       AND EpsProfileId = PDPCP) AS five_g,
        count(DISTINCT MSISDN) FILTER (WHERE healthy) AS healthy,
        count(DISTINCT MSISDN) FILTER (WHERE volte AND NOT healthy) AS unhealthy
    FROM r GROUP BY CDRtime
)
SELECT CDRtime,
    coalesce(total - lag(total) OVER w, 0)::BIGINT AS total_change,
    coalesce(volte - lag(volte) OVER w, 0)::BIGINT AS volte_change,
    coalesce(vowifi - lag(vowifi) OVER w, 0)::BIGINT AS vowifi_change,
    coalesce(five_g - lag(five_g) OVER w, 0)::BIGINT AS five_g_change,
    coalesce(healthy - lag(healthy) OVER w, 0)::BIGINT AS healthy_change,
    coalesce(unhealthy - lag(unhealthy) OVER w, 0)::BIGINT AS unhealthy_change
FROM t WINDOW w AS (ORDER BY CDRtime)
