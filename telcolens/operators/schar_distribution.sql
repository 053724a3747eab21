-- Daily numbers per subscriber-character class.
SELECT CDRtime, c AS schar_class, count(DISTINCT MSISDN)::BIGINT AS subscribers FROM (
    SELECT CDRtime, MSISDN,
        CASE WHEN SCHAR = '2' THEN 'Data SIM' WHEN SCHAR = '0' THEN 'Mobile Internet' WHEN SCHAR = '5' THEN 'Kidzo1'
             WHEN SCHAR = '6' THEN 'Kidzo2' WHEN coalesce(SCHAR, '') <> '' THEN 'Other' END AS c
    FROM subscriber_snapshot WHERE MSISDN IS NOT NULL
) WHERE c IS NOT NULL GROUP BY CDRtime, c
