-- Daily data-SIM counts.
WITH f AS (
    SELECT CDRtime, MSISDN,
        bool_or(coalesce(TICK, '') = '' AND (coalesce(PDPCP, '') <> '' OR coalesce(EpsIndDefContextId, '') <> '')) AS ds,
        bool_or(coalesce(TICK, '') = '' AND (coalesce(PDPCP, '') <> '' OR coalesce(EpsIndDefContextId, '') <> '')
                AND coalesce(EpsProfileId, '') = '') AS d23,
        bool_or(coalesce(TICK, '') = '' AND (coalesce(PDPCP, '') <> '' OR coalesce(EpsIndDefContextId, '') <> '')
                AND coalesce(EpsProfileId IN ('503', '511', '524', '530', '531', '533', '535', '536', '537', '540',
                    '554', '557', '578', '579', '580', '585', '592', '593', '594', '595', '5111', '5113', '5115'), false)) AS d5,
        bool_or(coalesce(EpsIndDefContextId, '') <> '' AND NOT EpsIndDefContextId LIKE '%37'
                AND NOT EpsIndDefContextId LIKE '%00') AS corp
    FROM subscriber_snapshot WHERE MSISDN IS NOT NULL GROUP BY CDRtime, MSISDN
)
SELECT CDRtime, count_if(ds)::BIGINT AS data_sims, count_if(d23)::BIGINT AS data_2g3g,
    greatest(0, count_if(ds) - count_if(d23) - count_if(d5))::BIGINT AS data_4g,
    count_if(d5)::BIGINT AS data_5g, count_if(corp)::BIGINT AS corporate
FROM f GROUP BY CDRtime
