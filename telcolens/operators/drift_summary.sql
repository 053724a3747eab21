-- ENUM numbers starting 201 that are absent from the 2025-01-10 snapshot or not VoLTE there.
WITH r AS (
    SELECT coalesce(try_strptime(process_date, '%Y-%m-%d')::DATE, DATE '2025-01-10') AS process_date,
        coalesce(msisdn, '') AS msisdn, coalesce(source_file, '') AS source_file
    FROM enum_records
), g AS (
    SELECT process_date, msisdn, bool_or(source_file = 'SIPW') AS in_sipw, bool_or(source_file = 'KIPW') AS in_kipw,
        bool_or(source_file = 'YIPW') AS in_yipw
    FROM r GROUP BY process_date, msisdn
), e AS (SELECT * FROM g WHERE process_date = (SELECT max(process_date) FROM g) AND msisdn LIKE '201%'),
d AS (
    SELECT e.*, s.MSISDN AS m, s.TICK FROM e
    LEFT JOIN (SELECT MSISDN, TICK FROM subscriber_snapshot WHERE CDRtime = DATE '2025-01-10') s ON s.MSISDN = e.msisdn
)
SELECT count(*)::BIGINT AS total, count_if(in_sipw)::BIGINT AS in_sipw, count_if(in_kipw)::BIGINT AS in_kipw,
    count_if(in_yipw)::BIGINT AS in_yipw
FROM d WHERE m IS NULL OR coalesce(TICK, '') <> '215'
