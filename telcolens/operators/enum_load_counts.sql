-- Rows per ENUM date and node, with the newest date.
WITH r AS (
    SELECT coalesce(try_strptime(process_date, '%Y-%m-%d')::DATE, DATE '2025-01-10') AS process_date,
        coalesce(source_file, '') AS source_file FROM enum_records
)
SELECT process_date, source_file, count(*)::BIGINT AS rows, (SELECT max(process_date) FROM r) AS latest_date
FROM r GROUP BY process_date, source_file
