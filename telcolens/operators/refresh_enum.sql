-- Typed ENUM records: text date parsed (2025-01-10 when NULL or invalid), NULL text made ''.
SELECT coalesce(try_strptime(process_date, '%Y-%m-%d')::DATE, DATE '2025-01-10') AS process_date,
    coalesce(msisdn, '') AS msisdn, coalesce(naptrTxt, '') AS naptrTxt, coalesce(source_file, '') AS source_file
FROM enum_records
