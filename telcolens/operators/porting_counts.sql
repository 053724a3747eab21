-- Porting rows per date, prefix and code.
SELECT Date, Prefix, NPREFIX AS value, count(*)::BIGINT AS Count FROM porting_records GROUP BY Date, Prefix, NPREFIX
