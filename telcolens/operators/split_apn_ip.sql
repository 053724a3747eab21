-- APN code and IP address from each row's EPS IP field.
SELECT mscid, CDRtime, source_file, EpsUserIpV4Address,
    CASE WHEN coalesce(EpsUserIpV4Address, '') LIKE '%$%' THEN right(split_part(EpsUserIpV4Address, '$', 1), 3) ELSE '' END AS APN_Code,
    CASE WHEN coalesce(EpsUserIpV4Address, '') LIKE '%$%' THEN split_part(EpsUserIpV4Address, '$', 2) ELSE '' END AS IP_Address
FROM subscriber_snapshot
