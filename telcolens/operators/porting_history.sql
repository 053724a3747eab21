-- Newest ten porting records per listed number, labelled.
WITH k AS (SELECT DISTINCT regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS key FROM lookup_keys),
r AS (
    SELECT p.*, row_number() OVER (PARTITION BY p.MSISDN ORDER BY Date DESC, processing_time DESC, source_file) AS rank
    FROM porting_records p WHERE p.MSISDN IN (SELECT key FROM k)
)
SELECT MSISDN, rank::INTEGER AS rank, Date, NPREFIX,
    CASE NPREFIX WHEN 'QPM' THEN 'Ported IN to HOME' WHEN 'QPI' THEN 'Ported OUT to Vodafone'
         WHEN 'QPE' THEN 'Ported OUT to Orange' WHEN 'QPQ' THEN 'Ported OUT to WE' ELSE NPREFIX END AS status,
    source_file
FROM r WHERE rank <= 10
