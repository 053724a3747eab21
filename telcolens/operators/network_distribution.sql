-- Daily network mix: distinct numbers per network class, share of the date's class sum.
WITH r AS (
    SELECT CDRtime, MSISDN,
        CASE WHEN coalesce(length(EpsProfileId) >= 3 AND (EpsProfileId LIKE '3%' OR EpsProfileId LIKE '5%')
                           AND EpsProfileId = PDPCP, false) THEN '5G'
             WHEN TICK = '215' THEN '4G VoLTE'
             WHEN TICK IN ('190', '201', '203', '205') AND coalesce(EpsProfileId, '') = '' THEN '2G/3G'
             WHEN TICK IN ('190', '201', '203', '205') THEN '4G' END AS network
    FROM subscriber_snapshot WHERE MSISDN IS NOT NULL
), c AS (
    SELECT CDRtime, network, count(DISTINCT MSISDN)::BIGINT AS subscribers FROM r WHERE network IS NOT NULL
    GROUP BY CDRtime, network
)
SELECT CDRtime, network, subscribers,
    ((2000 * subscribers + s) // (2 * s)) / 10.0::DOUBLE AS pct
FROM (SELECT *, sum(subscribers) OVER (PARTITION BY CDRtime)::BIGINT AS s FROM c)
