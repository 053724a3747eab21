-- Twelve KPI lines per date; data-SIM tiers divide by data SIMs, the rest by the date's numbers.
WITH f AS (
    SELECT CDRtime, MSISDN,
        bool_or(coalesce(TICK = '215', false)) AS volte,
        bool_or(coalesce(EpsAccessRestriction = '0', false)) AS vowifi,
        bool_or(coalesce(length(EpsProfileId) >= 3 AND (EpsProfileId LIKE '3%' OR EpsProfileId LIKE '5%')
                         AND EpsProfileId = PDPCP, false)) AS five_g,
        bool_or(coalesce(VLRADD, '') <> '' AND NOT coalesce(VLRADD LIKE '1920117900%', false)) AS roaming,
        bool_or(coalesce(VLRADD LIKE '1920117900%', false)) AS local,
        bool_or(coalesce(VLRADD, '') = '' AND coalesce(TICK, '') = '' AND coalesce(PDPCP, '') = ''
                AND length(MSISDN) BETWEEN 9 AND 11 AND MSISDN LIKE '%611%') AS fixed_fvno,
        bool_or(coalesce(TICK, '') = '' AND (coalesce(PDPCP, '') <> '' OR coalesce(EpsIndDefContextId, '') <> '')) AS ds,
        bool_or(coalesce(TICK, '') = '' AND (coalesce(PDPCP, '') <> '' OR coalesce(EpsIndDefContextId, '') <> '')
                AND coalesce(EpsProfileId, '') = '') AS d23,
        bool_or(coalesce(TICK, '') = '' AND (coalesce(PDPCP, '') <> '' OR coalesce(EpsIndDefContextId, '') <> '')
                AND coalesce(EpsProfileId IN ('503', '511', '524', '530', '531', '533', '535', '536', '537', '540',
                    '554', '557', '578', '579', '580', '585', '592', '593', '594', '595', '5111', '5113', '5115'), false)) AS d5,
        bool_or(coalesce(EpsIndDefContextId, '') <> '' AND NOT EpsIndDefContextId LIKE '%37'
                AND NOT EpsIndDefContextId LIKE '%00') AS corp
    FROM subscriber_snapshot WHERE MSISDN IS NOT NULL GROUP BY CDRtime, MSISDN
), c AS (
    SELECT CDRtime, count(*)::BIGINT AS total, count_if(volte)::BIGINT AS volte, count_if(vowifi)::BIGINT AS vowifi,
        count_if(five_g)::BIGINT AS five_g, count_if(roaming)::BIGINT AS roaming, count_if(local)::BIGINT AS local,
        count_if(fixed_fvno)::BIGINT AS fixed_fvno, count_if(ds)::BIGINT AS ds, count_if(d23)::BIGINT AS d23,
        greatest(0, count_if(ds) - count_if(d23) - count_if(d5))::BIGINT AS d4, count_if(d5)::BIGINT AS d5,
        count_if(corp)::BIGINT AS corp
    FROM f GROUP BY CDRtime
), l AS (
    SELECT CDRtime, 'Voice' AS category, 'Total Subscribers' AS metric, total AS n, total AS d FROM c
    UNION ALL SELECT CDRtime, 'Voice', 'VoLTE Subscribers', volte, total FROM c
    UNION ALL SELECT CDRtime, 'Voice', 'VoWiFi Subscribers', vowifi, total FROM c
    UNION ALL SELECT CDRtime, 'Voice', '5G Subscribers', five_g, total FROM c
    UNION ALL SELECT CDRtime, 'Roaming', 'Roaming Subscribers', roaming, total FROM c
    UNION ALL SELECT CDRtime, 'Roaming', 'Egypt/Local Subscribers', local, total FROM c
    UNION ALL SELECT CDRtime, 'Roaming', 'Fixed FVNO Subscribers', fixed_fvno, total FROM c
    UNION ALL SELECT CDRtime, 'Data SIMs', 'Total Data SIMs', ds, total FROM c
    UNION ALL SELECT CDRtime, 'Data SIMs', '2G/3G Data SIMs', d23, ds FROM c
    UNION ALL SELECT CDRtime, 'Data SIMs', '4G Data SIMs', d4, ds FROM c
    UNION ALL SELECT CDRtime, 'Data SIMs', '5G Data SIMs', d5, ds FROM c
    UNION ALL SELECT CDRtime, 'Data SIMs', 'Corporate Data', corp, total FROM c
)
SELECT CDRtime, category, metric, n AS subscribers,
    CASE WHEN d = 0 THEN NULL ELSE ((2000 * n + d) // (2 * d)) / 10.0::DOUBLE END AS pct
FROM l
