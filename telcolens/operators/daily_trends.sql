-- Eight-day trend: exact distinct numbers per segment and date.
WITH r AS (
    SELECT CDRtime, MSISDN,
        coalesce(TICK = '215', false) AS volte,
        coalesce(TICK = '215', false) AND coalesce(EpsProfileId, '') <> ''
            AND coalesce(EpsIndMappingContextId IN ('15$2008300586', '15$1008300586'), false)
            AND coalesce(IMPI, '') <> '' AS healthy,
        *
    FROM subscriber_snapshot
    WHERE MSISDN IS NOT NULL AND CDRtime >= DATE '2025-01-10' - INTERVAL 7 DAY
)
SELECT CDRtime,
    count(DISTINCT MSISDN)::BIGINT AS total,
    count(DISTINCT MSISDN) FILTER (WHERE volte)::BIGINT AS volte,
    count(DISTINCT MSISDN) FILTER (WHERE EpsAccessRestriction = '0')::BIGINT AS vowifi,
    count(DISTINCT MSISDN) FILTER (WHERE length(EpsProfileId) >= 3 AND (EpsProfileId LIKE '3%' OR EpsProfileId LIKE '5%')
                                   AND EpsProfileId = PDPCP)::BIGINT AS five_g,
    count(DISTINCT MSISDN) FILTER (WHERE TICK IN ('190', '201', '203', '205') AND coalesce(EpsProfileId, '') <> '')::BIGINT AS cs_4g,
    count(DISTINCT MSISDN) FILTER (WHERE TICK IN ('190', '201', '203', '205') AND coalesce(EpsProfileId, '') = '')::BIGINT AS cs_2g3g,
    count(DISTINCT MSISDN) FILTER (WHERE healthy)::BIGINT AS healthy,
    count(DISTINCT MSISDN) FILTER (WHERE volte AND NOT healthy)::BIGINT AS unhealthy
FROM r GROUP BY CDRtime
