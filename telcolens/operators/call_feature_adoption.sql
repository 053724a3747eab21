-- Daily call-feature adoption: numbers with the feature set to '1', share of the date's numbers.
WITH t AS (SELECT CDRtime, count(DISTINCT MSISDN)::BIGINT AS total FROM subscriber_snapshot
           WHERE MSISDN IS NOT NULL GROUP BY CDRtime),
f AS (
    SELECT CDRtime, 'CFU' AS feature, count(DISTINCT MSISDN) FILTER (WHERE CFU = '1')::BIGINT AS n FROM subscriber_snapshot GROUP BY CDRtime
    UNION ALL SELECT CDRtime, 'CFB', count(DISTINCT MSISDN) FILTER (WHERE CFB = '1') FROM subscriber_snapshot GROUP BY CDRtime
    UNION ALL SELECT CDRtime, 'HOLD', count(DISTINCT MSISDN) FILTER (WHERE HOLD = '1') FROM subscriber_snapshot GROUP BY CDRtime
    UNION ALL SELECT CDRtime, 'CAW', count(DISTINCT MSISDN) FILTER (WHERE CAW = '1') FROM subscriber_snapshot GROUP BY CDRtime
    UNION ALL SELECT CDRtime, 'MCN', count(DISTINCT MSISDN) FILTER (WHERE DCF = '1') FROM subscriber_snapshot GROUP BY CDRtime
    UNION ALL SELECT CDRtime, 'CLIR', count(DISTINCT MSISDN) FILTER (WHERE CLIR = '1') FROM subscriber_snapshot GROUP BY CDRtime
    UNION ALL SELECT CDRtime, 'COLP', count(DISTINCT MSISDN) FILTER (WHERE COLP = '1') FROM subscriber_snapshot GROUP BY CDRtime
)
SELECT f.CDRtime, feature, n::BIGINT AS subscribers,
    CASE WHEN total = 0 THEN NULL ELSE ((2000 * n + total) // (2 * total)) / 10.0::DOUBLE END AS pct
FROM f JOIN t USING (CDRtime)
