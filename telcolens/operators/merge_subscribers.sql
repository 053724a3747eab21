-- One subscriber row per file and directory key: first non-empty decoded value per attribute in entry order.
WITH files AS (
    SELECT file_name FROM export_lines
    WHERE (file_name LIKE '%.ldif' OR file_name LIKE '%.ldif.gz')
    GROUP BY file_name
    HAVING NOT (upper(regexp_extract(file_name, '([^/]*)$', 1)) LIKE 'MNP\_%' ESCAPE '\'
             OR upper(regexp_extract(file_name, '([^/]*)$', 1)) LIKE 'MNP.%')
), l AS (
    SELECT e.file_name, e.line_no, regexp_replace(e.line, '\r$', '') AS line
    FROM export_lines e JOIN files f ON e.file_name = f.file_name
), t AS (
    SELECT *, regexp_replace(line, '^\s+|\s+$', '', 'g') = '' AS sep FROM l
), n AS (
    SELECT *, sum(CASE WHEN sep THEN 1 ELSE 0 END) OVER (PARTITION BY file_name ORDER BY line_no) AS entry FROM t
), kv AS (
    SELECT file_name, entry, line_no,
        regexp_replace(split_part(line, ':', 1), '^\s+|\s+$', '', 'g') AS attr,
        regexp_replace(substr(line, strpos(line, ':') + 1), '^\s+|\s+$', '', 'g') AS value
    FROM n WHERE NOT sep AND NOT starts_with(regexp_replace(line, '^\s+', '', 'g'), '#') AND contains(line, ':')
), kept AS (
    SELECT file_name, entry, attr,
        coalesce(CASE WHEN attr = 'EpsIndMappingContextId'
                      THEN arg_max(value, line_no) FILTER (WHERE value IN ('15$2008300586', '15$1008300586')) END,
                 arg_min(value, line_no)) AS value
    FROM kv GROUP BY file_name, entry, attr
), dns AS (
    SELECT file_name, entry, value AS dn,
        row_number() OVER (PARTITION BY file_name ORDER BY entry)::BIGINT AS entry_pos
    FROM kept WHERE attr = 'dn'
), keyed AS (
    SELECT k.file_name, k.entry, nullif(regexp_extract(d.dn, '(?i)mscid=([^,]*)', 1), '') AS mscid, k.attr,
        CASE WHEN k.attr = 'CFUT10FNUM' THEN CASE WHEN (regexp_replace(regexp_replace(k.value, '^\s+|\s+$', '', 'g'), '^:\s*', '') <> '' AND regexp_matches(regexp_replace(regexp_replace(k.value, '^\s+|\s+$', '', 'g'), '^:\s*', ''), '^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$')) THEN nullif(regexp_replace(substr(lower(hex(from_base64(regexp_replace(regexp_replace(k.value, '^\s+|\s+$', '', 'g'), '^:\s*', '')))), 3), '(.)(.)', '\2\1', 'g'), '') END WHEN k.attr = 'CFBTS10FNUM' THEN CASE WHEN (regexp_replace(regexp_replace(k.value, '^\s+|\s+$', '', 'g'), '^:\s*', '') <> '' AND regexp_matches(regexp_replace(regexp_replace(k.value, '^\s+|\s+$', '', 'g'), '^:\s*', ''), '^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$')) THEN nullif(regexp_replace(substr(lower(hex(from_base64(regexp_replace(regexp_replace(k.value, '^\s+|\s+$', '', 'g'), '^:\s*', '')))), 3), '(.)(.)', '\2\1', 'g'), '') END WHEN k.attr = 'CFNRCTS10FNUM' THEN CASE WHEN (regexp_replace(regexp_replace(k.value, '^\s+|\s+$', '', 'g'), '^:\s*', '') <> '' AND regexp_matches(regexp_replace(regexp_replace(k.value, '^\s+|\s+$', '', 'g'), '^:\s*', ''), '^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$')) THEN nullif(regexp_replace(substr(lower(hex(from_base64(regexp_replace(regexp_replace(k.value, '^\s+|\s+$', '', 'g'), '^:\s*', '')))), 3), '(.)(.)', '\2\1', 'g'), '') END WHEN k.attr = 'CFNRYTS10FNUM' THEN CASE WHEN (regexp_replace(regexp_replace(k.value, '^\s+|\s+$', '', 'g'), '^:\s*', '') <> '' AND regexp_matches(regexp_replace(regexp_replace(k.value, '^\s+|\s+$', '', 'g'), '^:\s*', ''), '^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$')) THEN nullif(regexp_replace(substr(lower(hex(from_base64(regexp_replace(regexp_replace(k.value, '^\s+|\s+$', '', 'g'), '^:\s*', '')))), 3), '(.)(.)', '\2\1', 'g'), '') END WHEN k.attr = 'DCFTS10FNUM' THEN CASE WHEN (regexp_replace(regexp_replace(k.value, '^\s+|\s+$', '', 'g'), '^:\s*', '') <> '' AND regexp_matches(regexp_replace(regexp_replace(k.value, '^\s+|\s+$', '', 'g'), '^:\s*', ''), '^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$')) THEN nullif(regexp_replace(substr(lower(hex(from_base64(regexp_replace(regexp_replace(k.value, '^\s+|\s+$', '', 'g'), '^:\s*', '')))), 3), '(.)(.)', '\2\1', 'g'), '') END WHEN k.attr = 'SCHAR' THEN CASE WHEN (regexp_replace(regexp_replace(k.value, '^\s+|\s+$', '', 'g'), '^:\s*', '') <> '' AND regexp_matches(regexp_replace(regexp_replace(k.value, '^\s+|\s+$', '', 'g'), '^:\s*', ''), '^(?:[A-Za-z0-9+/]{4})*(?:[A-Za-z0-9+/]{2}==|[A-Za-z0-9+/]{3}=)?$')) AND octet_length(from_base64(regexp_replace(regexp_replace(k.value, '^\s+|\s+$', '', 'g'), '^:\s*', ''))) BETWEEN 1 AND 8 THEN (('0x' || array_to_string(list_reverse(regexp_extract_all(hex(from_base64(regexp_replace(regexp_replace(k.value, '^\s+|\s+$', '', 'g'), '^:\s*', ''))), '..')), ''))::UBIGINT)::VARCHAR END ELSE k.value END AS v
    FROM kept k JOIN dns d ON k.file_name = d.file_name AND k.entry = d.entry
    WHERE k.attr IN ('MSISDN', 'IMSI', 'CSP', 'CSLOC', 'VLRADD', 'PDPCP', 'TICK', 'OBO', 'OBI', 'OBR', 'TS11', 'TS21', 'TS22', 'PRBT', 'NAM', 'DCF', 'CAW', 'HOLD', 'CFB', 'CFNRC', 'CFNRY', 'CFU', 'CLIR', 'SOCLIR', 'SOCLIP', 'CLIP', 'CAT', 'EpsImeiSv', 'EpsLastUpdateLocationDate', 'EpsLastActivityDate', 'EpsAccessRestriction', 'EpsStnSr', 'EpsAutomaticProvisioned', 'EpsRoamAllow', 'EpsRoamRestrict', 'EpsRoamingServiceAreaId', 'ImsLastActivityDate', 'ImsRoamAllow', 'ImsBarrInd', 'COLP', 'SOCOLP', 'EpsIndDefContextId', 'EpsIndMappingContextId', 'EpsProfileId', 'EpsUserIpV4Address', 'IMPI', 'CFUT10FNUM', 'CFBTS10FNUM', 'CFNRCTS10FNUM', 'CFNRYTS10FNUM', 'DCFTS10FNUM', 'SCHAR')
), merged AS (
    SELECT file_name AS source_file, mscid,
    arg_min(v, entry) FILTER (WHERE attr = 'MSISDN' AND v IS NOT NULL AND v <> '') AS MSISDN,
    arg_min(v, entry) FILTER (WHERE attr = 'IMSI' AND v IS NOT NULL AND v <> '') AS IMSI,
    arg_min(v, entry) FILTER (WHERE attr = 'CSP' AND v IS NOT NULL AND v <> '') AS CSP,
    arg_min(v, entry) FILTER (WHERE attr = 'CSLOC' AND v IS NOT NULL AND v <> '') AS CSLOC,
    arg_min(v, entry) FILTER (WHERE attr = 'VLRADD' AND v IS NOT NULL AND v <> '') AS VLRADD,
    arg_min(v, entry) FILTER (WHERE attr = 'PDPCP' AND v IS NOT NULL AND v <> '') AS PDPCP,
    arg_min(v, entry) FILTER (WHERE attr = 'TICK' AND v IS NOT NULL AND v <> '') AS TICK,
    arg_min(v, entry) FILTER (WHERE attr = 'OBO' AND v IS NOT NULL AND v <> '') AS OBO,
    arg_min(v, entry) FILTER (WHERE attr = 'OBI' AND v IS NOT NULL AND v <> '') AS OBI,
    arg_min(v, entry) FILTER (WHERE attr = 'OBR' AND v IS NOT NULL AND v <> '') AS OBR,
    arg_min(v, entry) FILTER (WHERE attr = 'TS11' AND v IS NOT NULL AND v <> '') AS TS11,
    arg_min(v, entry) FILTER (WHERE attr = 'TS21' AND v IS NOT NULL AND v <> '') AS TS21,
    arg_min(v, entry) FILTER (WHERE attr = 'TS22' AND v IS NOT NULL AND v <> '') AS TS22,
    arg_min(v, entry) FILTER (WHERE attr = 'PRBT' AND v IS NOT NULL AND v <> '') AS PRBT,
    arg_min(v, entry) FILTER (WHERE attr = 'NAM' AND v IS NOT NULL AND v <> '') AS NAM,
    arg_min(v, entry) FILTER (WHERE attr = 'DCF' AND v IS NOT NULL AND v <> '') AS DCF,
    arg_min(v, entry) FILTER (WHERE attr = 'CAW' AND v IS NOT NULL AND v <> '') AS CAW,
    arg_min(v, entry) FILTER (WHERE attr = 'HOLD' AND v IS NOT NULL AND v <> '') AS HOLD,
    arg_min(v, entry) FILTER (WHERE attr = 'CFB' AND v IS NOT NULL AND v <> '') AS CFB,
    arg_min(v, entry) FILTER (WHERE attr = 'CFNRC' AND v IS NOT NULL AND v <> '') AS CFNRC,
    arg_min(v, entry) FILTER (WHERE attr = 'CFNRY' AND v IS NOT NULL AND v <> '') AS CFNRY,
    arg_min(v, entry) FILTER (WHERE attr = 'CFU' AND v IS NOT NULL AND v <> '') AS CFU,
    arg_min(v, entry) FILTER (WHERE attr = 'CLIR' AND v IS NOT NULL AND v <> '') AS CLIR,
    arg_min(v, entry) FILTER (WHERE attr = 'SOCLIR' AND v IS NOT NULL AND v <> '') AS SOCLIR,
    arg_min(v, entry) FILTER (WHERE attr = 'SOCLIP' AND v IS NOT NULL AND v <> '') AS SOCLIP,
    arg_min(v, entry) FILTER (WHERE attr = 'CLIP' AND v IS NOT NULL AND v <> '') AS CLIP,
    arg_min(v, entry) FILTER (WHERE attr = 'CAT' AND v IS NOT NULL AND v <> '') AS CAT,
    arg_min(v, entry) FILTER (WHERE attr = 'EpsImeiSv' AND v IS NOT NULL AND v <> '') AS EpsImeiSv,
    arg_min(v, entry) FILTER (WHERE attr = 'EpsLastUpdateLocationDate' AND v IS NOT NULL AND v <> '') AS EpsLastUpdateLocationDate,
    arg_min(v, entry) FILTER (WHERE attr = 'EpsLastActivityDate' AND v IS NOT NULL AND v <> '') AS EpsLastActivityDate,
    arg_min(v, entry) FILTER (WHERE attr = 'EpsAccessRestriction' AND v IS NOT NULL AND v <> '') AS EpsAccessRestriction,
    arg_min(v, entry) FILTER (WHERE attr = 'EpsStnSr' AND v IS NOT NULL AND v <> '') AS EpsStnSr,
    arg_min(v, entry) FILTER (WHERE attr = 'EpsAutomaticProvisioned' AND v IS NOT NULL AND v <> '') AS EpsAutomaticProvisioned,
    arg_min(v, entry) FILTER (WHERE attr = 'EpsRoamAllow' AND v IS NOT NULL AND v <> '') AS EpsRoamAllow,
    arg_min(v, entry) FILTER (WHERE attr = 'EpsRoamRestrict' AND v IS NOT NULL AND v <> '') AS EpsRoamRestrict,
    arg_min(v, entry) FILTER (WHERE attr = 'EpsRoamingServiceAreaId' AND v IS NOT NULL AND v <> '') AS EpsRoamingServiceAreaId,
    arg_min(v, entry) FILTER (WHERE attr = 'ImsLastActivityDate' AND v IS NOT NULL AND v <> '') AS ImsLastActivityDate,
    arg_min(v, entry) FILTER (WHERE attr = 'ImsRoamAllow' AND v IS NOT NULL AND v <> '') AS ImsRoamAllow,
    arg_min(v, entry) FILTER (WHERE attr = 'ImsBarrInd' AND v IS NOT NULL AND v <> '') AS ImsBarrInd,
    arg_min(v, entry) FILTER (WHERE attr = 'COLP' AND v IS NOT NULL AND v <> '') AS COLP,
    arg_min(v, entry) FILTER (WHERE attr = 'SOCOLP' AND v IS NOT NULL AND v <> '') AS SOCOLP,
    arg_min(v, entry) FILTER (WHERE attr = 'EpsIndDefContextId' AND v IS NOT NULL AND v <> '') AS EpsIndDefContextId,
    arg_min(v, entry) FILTER (WHERE attr = 'EpsIndMappingContextId' AND v IS NOT NULL AND v <> '') AS EpsIndMappingContextId,
    arg_min(v, entry) FILTER (WHERE attr = 'EpsProfileId' AND v IS NOT NULL AND v <> '') AS EpsProfileId,
    arg_min(v, entry) FILTER (WHERE attr = 'EpsUserIpV4Address' AND v IS NOT NULL AND v <> '') AS EpsUserIpV4Address,
    arg_min(v, entry) FILTER (WHERE attr = 'IMPI' AND v IS NOT NULL AND v <> '') AS IMPI,
    arg_min(v, entry) FILTER (WHERE attr = 'CFUT10FNUM' AND v IS NOT NULL AND v <> '') AS CFUT10FNUM,
    arg_min(v, entry) FILTER (WHERE attr = 'CFBTS10FNUM' AND v IS NOT NULL AND v <> '') AS CFBTS10FNUM,
    arg_min(v, entry) FILTER (WHERE attr = 'CFNRCTS10FNUM' AND v IS NOT NULL AND v <> '') AS CFNRCTS10FNUM,
    arg_min(v, entry) FILTER (WHERE attr = 'CFNRYTS10FNUM' AND v IS NOT NULL AND v <> '') AS CFNRYTS10FNUM,
    arg_min(v, entry) FILTER (WHERE attr = 'DCFTS10FNUM' AND v IS NOT NULL AND v <> '') AS DCFTS10FNUM,
    arg_min(v, entry) FILTER (WHERE attr = 'SCHAR' AND v IS NOT NULL AND v <> '') AS SCHAR
    FROM keyed WHERE mscid IS NOT NULL GROUP BY file_name, mscid
)
SELECT * FROM merged WHERE MSISDN IS NOT NULL AND MSISDN <> ''
