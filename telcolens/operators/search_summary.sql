-- Eight counts over the default search (TICK 215, PDPCP starting 5 or 4, APN set) on 2025-01-10.
WITH s AS (
    SELECT coalesce(TICK, '') AS TICK, coalesce(EpsIndDefContextId, '') AS EpsIndDefContextId,
        coalesce(EpsStnSr, '') AS EpsStnSr, coalesce(EpsUserIpV4Address, '') AS ip,
        coalesce(EpsAccessRestriction, '') AS ar,
        CASE WHEN coalesce(EpsUserIpV4Address, '') LIKE '%$%' THEN right(split_part(EpsUserIpV4Address, '$', 1), 3)
             ELSE '' END AS apn
    FROM subscriber_snapshot
    WHERE CDRtime = DATE '2025-01-10' AND TICK = '215' AND (PDPCP LIKE '5%' OR PDPCP LIKE '4%')
      AND coalesce(EpsIndDefContextId, '') <> ''
    ORDER BY MSISDN, source_file, mscid LIMIT 1000
)
SELECT count(*)::BIGINT AS rows, count_if(TICK = '215')::BIGINT AS volte,
    count_if(TICK = '215' AND EpsIndDefContextId = '')::BIGINT AS volte_no_apn,
    count_if(EpsStnSr <> '')::BIGINT AS has_stn_sr, count_if(ip <> '')::BIGINT AS has_ip,
    count_if(ar = '0')::BIGINT AS vowifi, count(DISTINCT nullif(apn, ''))::BIGINT AS apn_codes,
    count_if(EpsStnSr LIKE '201100000000%')::BIGINT AS stn_sr_fixed
FROM s
