-- Porting flows of 2025-01-10 per competitor, plus home totals.
WITH d AS (SELECT * FROM porting_records WHERE Date = DATE '2025-01-10'),
f AS (
    SELECT
        count_if(Prefix = '2010' AND NPREFIX = 'QPM')::BIGINT AS vi, count_if(Prefix = '2011' AND NPREFIX = 'QPI')::BIGINT AS vo,
        count_if(Prefix = '2012' AND NPREFIX = 'QPM')::BIGINT AS oi, count_if(Prefix = '2011' AND NPREFIX = 'QPE')::BIGINT AS oo,
        count_if(Prefix = '2015' AND NPREFIX = 'QPM')::BIGINT AS wi, count_if(Prefix = '2011' AND NPREFIX = 'QPQ')::BIGINT AS wo
    FROM d
)
SELECT 'Vodafone' AS operator, vi AS ported_in, vo AS ported_out, vi - vo AS net FROM f
UNION ALL SELECT 'Orange', oi, oo, oi - oo FROM f
UNION ALL SELECT 'WE', wi, wo, wi - wo FROM f
UNION ALL SELECT 'HOME', vi + oi + wi, vo + oo + wo, (vi + oi + wi) - (vo + oo + wo) FROM f
