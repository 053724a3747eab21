-- Every snapshot row with service, network and VoWiFi labels and feature flags.
SELECT coalesce(mscid, '') AS mscid, CDRtime, coalesce(source_file, '') AS source_file, coalesce(MSISDN, '') AS MSISDN,
    CASE coalesce(TICK, '') WHEN '215' THEN 'VoLTE' WHEN '201' THEN 'RPT (Call Tone)' WHEN '203' THEN 'RPT + Call Screening'
         WHEN '205' THEN 'Call Screening' WHEN 'N' THEN 'Not Configured' ELSE 'TICK ' || coalesce(TICK, '') END AS service,
    CASE left(coalesce(PDPCP, ''), 1) WHEN '5' THEN '5G' WHEN '4' THEN '4G+' WHEN '3' THEN '4G' WHEN '1' THEN '3G/2G'
         ELSE 'Other' END AS network,
    CASE coalesce(EpsAccessRestriction, '') WHEN '0' THEN 'VoWiFi Enabled' WHEN '32' THEN 'Data Only (No VoWiFi)'
         WHEN '128' THEN 'All Data Barred' ELSE 'Unknown (' || coalesce(EpsAccessRestriction, '') || ')' END AS vowifi,
    coalesce(CFU = '1', false) AS cfu, coalesce(CFB = '1', false) AS cfb, coalesce(HOLD = '1', false) AS hold,
    coalesce(CAW = '1', false) AS caw, coalesce(TS11 = '1', false) AS ts11, coalesce(TS21 = '1', false) AS ts21,
    coalesce(TS22 = '1', false) AS ts22,
    coalesce(TICK = '215', false) AND coalesce(EpsIndDefContextId, '') = '' AS missing_apn,
    coalesce(trim(CFUT10FNUM, E' \t\r\n\f\v') NOT IN ('', 'None', 'nan'), false)
        OR coalesce(trim(CFBTS10FNUM, E' \t\r\n\f\v') NOT IN ('', 'None', 'nan'), false)
        OR coalesce(trim(CFNRCTS10FNUM, E' \t\r\n\f\v') NOT IN ('', 'None', 'nan'), false)
        OR coalesce(trim(CFNRYTS10FNUM, E' \t\r\n\f\v') NOT IN ('', 'None', 'nan'), false)
        OR coalesce(trim(DCFTS10FNUM, E' \t\r\n\f\v') NOT IN ('', 'None', 'nan'), false) AS any_forwarding
FROM subscriber_snapshot
