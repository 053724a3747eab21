-- Daily voice KPIs: distinct numbers per segment and date, shares of the date's total.
WITH f AS (
    SELECT CDRtime, MSISDN,
        bool_or(coalesce(TICK = '215', false)) AS volte,
        bool_or(coalesce(EpsAccessRestriction = '0', false)) AS vowifi,
        bool_or(coalesce(length(EpsProfileId) >= 3 AND (EpsProfileId LIKE '3%' OR EpsProfileId LIKE '5%')
                         AND EpsProfileId = PDPCP, false)) AS five_g,
        bool_or(coalesce(VLRADD, '') <> '' AND NOT coalesce(VLRADD LIKE '1920117900%', false)) AS roaming,
        bool_or(coalesce(VLRADD LIKE '1920117900%', false)) AS local,
        bool_or(coalesce(VLRADD, '') = '' AND coalesce(TICK, '') = '' AND coalesce(PDPCP, '') = ''
                AND length(MSISDN) BETWEEN 9 AND 11 AND MSISDN LIKE '%611%') AS fixed_fvno
    FROM subscriber_snapshot WHERE MSISDN IS NOT NULL GROUP BY CDRtime, MSISDN
), c AS (
    SELECT CDRtime, count(*)::BIGINT AS total, count_if(volte)::BIGINT AS volte, count_if(vowifi)::BIGINT AS vowifi,
        count_if(five_g)::BIGINT AS five_g, count_if(roaming)::BIGINT AS roaming, count_if(local)::BIGINT AS local,
        count_if(fixed_fvno)::BIGINT AS fixed_fvno
    FROM f GROUP BY CDRtime
)
SELECT CDRtime, total, volte, vowifi, five_g, roaming, local, fixed_fvno,
    CASE WHEN total = 0 THEN NULL ELSE ((2000 * volte + total) // (2 * total)) / 10.0::DOUBLE END AS volte_pct,
    CASE WHEN total = 0 THEN NULL ELSE ((2000 * vowifi + total) // (2 * total)) / 10.0::DOUBLE END AS vowifi_pct,
    CASE WHEN total = 0 THEN NULL ELSE ((2000 * five_g + total) // (2 * total)) / 10.0::DOUBLE END AS five_g_pct,
    CASE WHEN total = 0 THEN NULL ELSE ((2000 * roaming + total) // (2 * total)) / 10.0::DOUBLE END AS roaming_pct,
    CASE WHEN total = 0 THEN NULL ELSE ((2000 * local + total) // (2 * total)) / 10.0::DOUBLE END AS local_pct,
    CASE WHEN total = 0 THEN NULL ELSE ((2000 * fixed_fvno + total) // (2 * total)) / 10.0::DOUBLE END AS fixed_fvno_pct
FROM c
