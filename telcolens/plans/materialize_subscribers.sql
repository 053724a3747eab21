-- Serving table: every lake row with NULL text as '' (load stamps are always set in the lake).
SELECT CDRtime, coalesce(mscid, '') AS mscid, coalesce(source_file, '') AS source_file, coalesce(MSISDN, '') AS MSISDN, coalesce(IMSI, '') AS IMSI, coalesce(CSP, '') AS CSP, coalesce(CSLOC, '') AS CSLOC, coalesce(VLRADD, '') AS VLRADD, coalesce(PDPCP, '') AS PDPCP, coalesce(TICK, '') AS TICK, coalesce(OBO, '') AS OBO, coalesce(OBI, '') AS OBI, coalesce(OBR, '') AS OBR, coalesce(TS11, '') AS TS11, coalesce(TS21, '') AS TS21, coalesce(TS22, '') AS TS22, coalesce(PRBT, '') AS PRBT, coalesce(NAM, '') AS NAM, coalesce(DCF, '') AS DCF, coalesce(CAW, '') AS CAW, coalesce(HOLD, '') AS HOLD, coalesce(CFB, '') AS CFB, coalesce(CFNRC, '') AS CFNRC, coalesce(CFNRY, '') AS CFNRY, coalesce(CFU, '') AS CFU, coalesce(CLIR, '') AS CLIR, coalesce(SOCLIR, '') AS SOCLIR, coalesce(SOCLIP, '') AS SOCLIP, coalesce(CLIP, '') AS CLIP, coalesce(CAT, '') AS CAT, coalesce(EpsImeiSv, '') AS EpsImeiSv, coalesce(EpsLastUpdateLocationDate, '') AS EpsLastUpdateLocationDate, coalesce(EpsLastActivityDate, '') AS EpsLastActivityDate, coalesce(EpsAccessRestriction, '') AS EpsAccessRestriction, coalesce(EpsStnSr, '') AS EpsStnSr, coalesce(EpsAutomaticProvisioned, '') AS EpsAutomaticProvisioned, coalesce(EpsRoamAllow, '') AS EpsRoamAllow, coalesce(EpsRoamRestrict, '') AS EpsRoamRestrict, coalesce(EpsRoamingServiceAreaId, '') AS EpsRoamingServiceAreaId, coalesce(ImsLastActivityDate, '') AS ImsLastActivityDate, coalesce(ImsRoamAllow, '') AS ImsRoamAllow, coalesce(ImsBarrInd, '') AS ImsBarrInd, coalesce(COLP, '') AS COLP, coalesce(SOCOLP, '') AS SOCOLP, coalesce(EpsIndDefContextId, '') AS EpsIndDefContextId, coalesce(EpsIndMappingContextId, '') AS EpsIndMappingContextId, coalesce(EpsProfileId, '') AS EpsProfileId, coalesce(EpsUserIpV4Address, '') AS EpsUserIpV4Address, coalesce(IMPI, '') AS IMPI, coalesce(CFUT10FNUM, '') AS CFUT10FNUM, coalesce(CFBTS10FNUM, '') AS CFBTS10FNUM, coalesce(CFNRCTS10FNUM, '') AS CFNRCTS10FNUM, coalesce(CFNRYTS10FNUM, '') AS CFNRYTS10FNUM, coalesce(DCFTS10FNUM, '') AS DCFTS10FNUM, coalesce(SCHAR, '') AS SCHAR,
    processing_time::TIMESTAMP AS processing_time
FROM subscriber_snapshot
