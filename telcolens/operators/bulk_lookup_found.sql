-- Distinct listed numbers present in the 2025-01-10 snapshot.
WITH k AS (SELECT DISTINCT regexp_replace(line, '^[ \t\r\n]+|[ \t\r\n]+$', '', 'g') AS key FROM lookup_keys)
SELECT count(DISTINCT MSISDN)::BIGINT AS found FROM subscriber_snapshot
WHERE CDRtime = DATE '2025-01-10' AND MSISDN IN (SELECT key FROM k)
