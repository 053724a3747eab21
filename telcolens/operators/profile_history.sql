-- Periods without change of every directory entry's profile, over all snapshot dates.
WITH ranked AS (
    SELECT mscid, CDRtime, coalesce(MSISDN, '') AS MSISDN, coalesce(IMSI, '') AS IMSI, coalesce(TICK, '') AS TICK,
        coalesce(PDPCP, '') AS PDPCP, coalesce(EpsProfileId, '') AS EpsProfileId, processing_time, source_file
    FROM subscriber_snapshot WHERE mscid IS NOT NULL AND CDRtime IS NOT NULL
), daily AS (
    SELECT * FROM ranked QUALIFY row_number() OVER (
        PARTITION BY mscid, CDRtime ORDER BY processing_time DESC NULLS LAST, source_file NULLS FIRST, MSISDN, IMSI, TICK, PDPCP, EpsProfileId) = 1
), dates AS (
    SELECT CDRtime, row_number() OVER (ORDER BY CDRtime) AS n FROM (SELECT DISTINCT CDRtime FROM subscriber_snapshot WHERE CDRtime IS NOT NULL)
), runs AS (
    SELECT d.*, n - row_number() OVER (PARTITION BY mscid, MSISDN, IMSI, TICK, PDPCP, EpsProfileId ORDER BY d.CDRtime) AS run
    FROM daily d JOIN dates USING (CDRtime)
)
SELECT mscid, MSISDN, IMSI, TICK, PDPCP, EpsProfileId, min(CDRtime) AS valid_from, max(CDRtime) AS valid_to,
    max(CDRtime) = (SELECT max(CDRtime) FROM dates) AS is_current
FROM runs GROUP BY mscid, MSISDN, IMSI, TICK, PDPCP, EpsProfileId, run
