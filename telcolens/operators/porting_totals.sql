-- Whole-lake porting totals as metric rows.
SELECT 'Total Records' AS Metric, count(*)::BIGINT AS Value FROM porting_records
UNION ALL SELECT 'Dates', count(DISTINCT Date)::BIGINT FROM porting_records
UNION ALL SELECT 'QPM', count_if(NPREFIX = 'QPM')::BIGINT FROM porting_records
UNION ALL SELECT 'QPI', count_if(NPREFIX = 'QPI')::BIGINT FROM porting_records
UNION ALL SELECT 'QPE', count_if(NPREFIX = 'QPE')::BIGINT FROM porting_records
UNION ALL SELECT 'QPQ', count_if(NPREFIX = 'QPQ')::BIGINT FROM porting_records
