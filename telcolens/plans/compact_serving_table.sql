-- Compaction changes the layout only: the same rows as the lake.
SELECT mscid, CDRtime, source_file, MSISDN, IMSI, CSP, CSLOC, VLRADD, PDPCP, TICK, OBO, OBI, OBR, TS11, TS21, TS22, PRBT, NAM, DCF, CAW, HOLD, CFB, CFNRC, CFNRY, CFU, CLIR, SOCLIR, SOCLIP, CLIP, CAT, EpsImeiSv, EpsLastUpdateLocationDate, EpsLastActivityDate, EpsAccessRestriction, EpsStnSr, EpsAutomaticProvisioned, EpsRoamAllow, EpsRoamRestrict, EpsRoamingServiceAreaId, ImsLastActivityDate, ImsRoamAllow, ImsBarrInd, COLP, SOCOLP, EpsIndDefContextId, EpsIndMappingContextId, EpsProfileId, EpsUserIpV4Address, IMPI, CFUT10FNUM, CFBTS10FNUM, CFNRCTS10FNUM, CFNRYTS10FNUM, DCFTS10FNUM, SCHAR,
    processing_time::TIMESTAMP AS processing_time, year, month, day
FROM subscriber_snapshot
