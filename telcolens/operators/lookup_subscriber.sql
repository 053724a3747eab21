-- Profile of MSISDN 201100000001 on 2025-01-10: smallest source_file, then mscid.
SELECT coalesce(MSISDN, '') AS MSISDN, coalesce(IMSI, '') AS IMSI, coalesce(TICK, '') AS TICK,
    coalesce(PDPCP, '') AS PDPCP, coalesce(EpsProfileId, '') AS EpsProfileId,
    coalesce(EpsIndDefContextId, '') AS EpsIndDefContextId, coalesce(EpsStnSr, '') AS EpsStnSr,
    coalesce(EpsUserIpV4Address, '') AS EpsUserIpV4Address, coalesce(CFU, '') AS CFU, coalesce(CFB, '') AS CFB,
    coalesce(HOLD, '') AS HOLD, coalesce(CAW, '') AS CAW, coalesce(TS11, '') AS TS11, coalesce(TS21, '') AS TS21,
    coalesce(TS22, '') AS TS22, coalesce(DCF, '') AS DCF, coalesce(EpsAccessRestriction, '') AS EpsAccessRestriction,
    CDRtime, coalesce(CFUT10FNUM, '') AS CFUT10FNUM, coalesce(CFBTS10FNUM, '') AS CFBTS10FNUM,
    coalesce(CFNRCTS10FNUM, '') AS CFNRCTS10FNUM, coalesce(CFNRYTS10FNUM, '') AS CFNRYTS10FNUM,
    coalesce(DCFTS10FNUM, '') AS DCFTS10FNUM
FROM subscriber_snapshot WHERE CDRtime = DATE '2025-01-10' AND MSISDN = '201100000001'
ORDER BY source_file, mscid LIMIT 1
