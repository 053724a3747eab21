-- Daily circuit-switched service mix: distinct numbers per class, share of the date's class sum.
WITH r AS (
    SELECT CDRtime, MSISDN,
        CASE WHEN TICK = '201' THEN 'CS RPT'
             WHEN TICK = '205' THEN 'CS Call Screening'
             WHEN TICK = '203' THEN 'CS RPT + Call Screening'
             WHEN TICK = '190' AND coalesce(EpsProfileId, '') = '' THEN 'Normal CS Subscriber'
             WHEN TICK = '242' AND coalesce(PDPCP, '') = '' THEN 'PreActive Dial' END AS service
    FROM subscriber_snapshot WHERE MSISDN IS NOT NULL
), c AS (
    SELECT CDRtime, service, count(DISTINCT MSISDN)::BIGINT AS subscribers FROM r WHERE service IS NOT NULL
    GROUP BY CDRtime, service
)
SELECT CDRtime, service, subscribers,
    ((2000 * subscribers + s) // (2 * s)) / 10.0::DOUBLE AS pct
FROM (SELECT *, sum(subscribers) OVER (PARTITION BY CDRtime)::BIGINT AS s FROM c)
