-- Porting counts labelled with operator and porting type.
SELECT Date,
    CASE Prefix WHEN '2010' THEN 'Vodafone' WHEN '2011' THEN 'HOME' WHEN '2012' THEN 'Orange' WHEN '2015' THEN 'WE'
         ELSE 'Other' END AS Operator,
    Prefix, NPREFIX AS value,
    CASE NPREFIX WHEN 'QPM' THEN 'Ported In' WHEN 'QPI' THEN 'Ported to Vodafone' WHEN 'QPE' THEN 'Ported to Orange'
         WHEN 'QPQ' THEN 'Ported to WE' ELSE NPREFIX END AS PortingType,
    count(*)::BIGINT AS Count
FROM porting_records GROUP BY Date, Prefix, NPREFIX
