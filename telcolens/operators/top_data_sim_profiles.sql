-- Daily top ten LTE profiles among data SIMs (ties by profile).
WITH c AS (
    SELECT CDRtime, CASE WHEN coalesce(EpsProfileId, '') = '' THEN '2G/3G' ELSE EpsProfileId END AS profile,
        count(DISTINCT MSISDN)::BIGINT AS subscribers
    FROM subscriber_snapshot
    WHERE MSISDN IS NOT NULL AND coalesce(TICK, '') = '' AND (coalesce(PDPCP, '') <> '' OR coalesce(EpsIndDefContextId, '') <> '')
    GROUP BY 1, 2
)
SELECT CDRtime, profile, subscribers FROM (
    SELECT *, row_number() OVER (PARTITION BY CDRtime ORDER BY subscribers DESC, profile) AS rk FROM c
) WHERE rk <= 10
