-- Daily VoWiFi access mix: distinct numbers per access class, share of the date's class sum.
WITH r AS (
    SELECT CDRtime, MSISDN,
        CASE WHEN EpsAccessRestriction = '0' AND PDPCP IN ('401', '405', '407', '412', '419', '420', '426', '467') THEN '4G + WiFi'
             WHEN EpsAccessRestriction = '0' AND PDPCP IN ('501', '505', '507', '512', '519', '520', '526', '567') THEN '5G + WiFi'
             WHEN EpsAccessRestriction = '32' THEN 'Data Only (No VoWiFi)'
             WHEN EpsAccessRestriction = '63' THEN 'All Data Barred' END AS access
    FROM subscriber_snapshot WHERE MSISDN IS NOT NULL
), c AS (
    SELECT CDRtime, access, count(DISTINCT MSISDN)::BIGINT AS subscribers FROM r WHERE access IS NOT NULL
    GROUP BY CDRtime, access
)
SELECT CDRtime, access, subscribers, ((2000 * subscribers + s) // (2 * s)) / 10.0::DOUBLE AS pct
FROM (SELECT *, sum(subscribers) OVER (PARTITION BY CDRtime)::BIGINT AS s FROM c)
