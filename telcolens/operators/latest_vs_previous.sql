-- Newest trend date with its counts and the change from the previous date present.
WITH r AS (
    SELECT CDRtime, MSISDN, coalesce(TICK = '215', false) AS volte,
        coalesce(TICK = '215', false) AND coalesce(EpsProfileId, '') <> ''
            AND coalesce(EpsIndMappingContextId IN ('15$2008300586', '15$1008300586'), false)
            AND coalesce(IMPI, '') <> '' AS healthy, *
    FROM subscriber_snapshot WHERE MSISDN IS NOT NULL AND CDRtime >= DATE '2025-01-10' - INTERVAL 7 DAY
), t AS (
    SELECT CDRtime, count(DISTINCT MSISDN)::BIGINT AS total, count(DISTINCT MSISDN) FILTER (WHERE volte)::BIGINT AS volte,
        count(DISTINCT MSISDN) FILTER (WHERE EpsAccessRestriction = '0')::BIGINT AS vowifi,
        count(DISTINCT MSISDN) FILTER (WHERE length(EpsProfileId) >= 3 AND (EpsProfileId LIKE '3%' OR EpsProfileId LIKE '5%')
                                       AND EpsProfileId = PDPCP)::BIGINT AS five_g,
        count(DISTINCT MSISDN) FILTER (WHERE healthy)::BIGINT AS healthy,
        count(DISTINCT MSISDN) FILTER (WHERE volte AND NOT healthy)::BIGINT AS unhealthy
    FROM r GROUP BY CDRtime
), c AS (
    SELECT *, total - lag(total) OVER w AS total_change, volte - lag(volte) OVER w AS volte_change,
        vowifi - lag(vowifi) OVER w AS vowifi_change, five_g - lag(five_g) OVER w AS five_g_change,
        healthy - lag(healthy) OVER w AS healthy_change, unhealthy - lag(unhealthy) OVER w AS unhealthy_change
    FROM t WINDOW w AS (ORDER BY CDRtime)
)
SELECT CDRtime, total, volte, vowifi, five_g, healthy, unhealthy, total_change::BIGINT AS total_change,
    volte_change::BIGINT AS volte_change, vowifi_change::BIGINT AS vowifi_change,
    five_g_change::BIGINT AS five_g_change, healthy_change::BIGINT AS healthy_change,
    unhealthy_change::BIGINT AS unhealthy_change
FROM c ORDER BY CDRtime DESC LIMIT 1
