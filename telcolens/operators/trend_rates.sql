-- Daily adoption and health rates over the eight-day trend, two decimals, halves up, newest first.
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
        count(DISTINCT MSISDN) FILTER (WHERE healthy) AS healthy
    FROM r GROUP BY CDRtime
), d AS (SELECT *, CASE WHEN total = 0 THEN 1 ELSE total END AS dt, CASE WHEN volte = 0 THEN 1 ELSE volte END AS dv FROM t)
SELECT CDRtime,
    ((20000 * volte + dt) // (2 * dt)) / 100.0::DOUBLE AS volte_rate,
    ((20000 * vowifi + dt) // (2 * dt)) / 100.0::DOUBLE AS vowifi_rate,
    ((20000 * five_g + dt) // (2 * dt)) / 100.0::DOUBLE AS five_g_rate,
    ((20000 * healthy + dv) // (2 * dv)) / 100.0::DOUBLE AS healthy_rate
FROM d ORDER BY CDRtime DESC
