-- Porting flows 2024-12-11 .. 2025-01-10: totals and whole-number daily averages (halves to even).
WITH d AS (
    SELECT Date,
        count_if(Prefix = '2010' AND NPREFIX = 'QPM') AS vi, count_if(Prefix = '2011' AND NPREFIX = 'QPI') AS vo,
        count_if(Prefix = '2012' AND NPREFIX = 'QPM') AS oi, count_if(Prefix = '2011' AND NPREFIX = 'QPE') AS oo,
        count_if(Prefix = '2015' AND NPREFIX = 'QPM') AS wi, count_if(Prefix = '2011' AND NPREFIX = 'QPQ') AS wo
    FROM porting_records WHERE Date BETWEEN DATE '2024-12-11' AND DATE '2025-01-10' GROUP BY Date
), t AS (
    SELECT coalesce(sum(vi), 0)::BIGINT AS vi, coalesce(sum(vo), 0)::BIGINT AS vo,
        coalesce(sum(oi), 0)::BIGINT AS oi, coalesce(sum(oo), 0)::BIGINT AS oo,
        coalesce(sum(wi), 0)::BIGINT AS wi, coalesce(sum(wo), 0)::BIGINT AS wo,
        greatest(count_if(vi > 0 OR vo > 0), 1) AS vd, greatest(count_if(oi > 0 OR oo > 0), 1) AS od,
        greatest(count_if(wi > 0 OR wo > 0), 1) AS wd, 31 AS hd
    FROM d
)
SELECT 'Vodafone' AS operator, vi AS ported_in, vo AS ported_out, vi - vo AS net,
    round_even(vi / vd, 0)::BIGINT AS avg_in, round_even(vo / vd, 0)::BIGINT AS avg_out,
    round_even((vi - vo) / vd, 0)::BIGINT AS avg_net FROM t
UNION ALL SELECT 'Orange', oi, oo, oi - oo, round_even(oi / od, 0)::BIGINT, round_even(oo / od, 0)::BIGINT,
    round_even((oi - oo) / od, 0)::BIGINT FROM t
UNION ALL SELECT 'WE', wi, wo, wi - wo, round_even(wi / wd, 0)::BIGINT, round_even(wo / wd, 0)::BIGINT,
    round_even((wi - wo) / wd, 0)::BIGINT FROM t
UNION ALL SELECT 'HOME', vi + oi + wi, vo + oo + wo, vi + oi + wi - vo - oo - wo,
    round_even((vi + oi + wi) / hd, 0)::BIGINT, round_even((vo + oo + wo) / hd, 0)::BIGINT,
    round_even((vi + oi + wi - vo - oo - wo) / hd, 0)::BIGINT FROM t
