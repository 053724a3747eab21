-- Daily report rows: KPI summary and six distributions per snapshot date, one section each.
SELECT CDRtime AS report_date, 'kpi' AS section, category AS category, metric AS label,
    subscribers, pct FROM (
-- Twelve KPI lines per date; data-SIM tiers divide by data SIMs, the rest by the date's numbers.
WITH f AS (
    SELECT CDRtime, MSISDN,
        bool_or(coalesce(TICK = '215', false)) AS volte,
        bool_or(coalesce(EpsAccessRestriction = '0', false)) AS vowifi,
        bool_or(coalesce(length(EpsProfileId) >= 3 AND (EpsProfileId LIKE '3%' OR EpsProfileId LIKE '5%')
                         AND EpsProfileId = PDPCP, false)) AS five_g,
        bool_or(coalesce(VLRADD, '') <> '' AND NOT coalesce(VLRADD LIKE '1920117900%', false)) AS roaming,
        bool_or(coalesce(VLRADD LIKE '1920117900%', false)) AS local,
        bool_or(coalesce(VLRADD, '') = '' AND coalesce(TICK, '') = '' AND coalesce(PDPCP, '') = ''
                AND length(MSISDN) BETWEEN 9 AND 11 AND MSISDN LIKE '%611%') AS fixed_fvno,
        bool_or(coalesce(TICK, '') = '' AND (coalesce(PDPCP, '') <> '' OR coalesce(EpsIndDefContextId, '') <> '')) AS ds,
        bool_or(coalesce(TICK, '') = '' AND (coalesce(PDPCP, '') <> '' OR coalesce(EpsIndDefContextId, '') <> '')
                AND coalesce(EpsProfileId, '') = '') AS d23,
        bool_or(coalesce(TICK, '') = '' AND (coalesce(PDPCP, '') <> '' OR coalesce(EpsIndDefContextId, '') <> '')
                AND coalesce(EpsProfileId IN ('503', '511', '524', '530', '531', '533', '535', '536', '537', '540',
                    '554', '557', '578', '579', '580', '585', '592', '593', '594', '595', '5111', '5113', '5115'), false)) AS d5,
        bool_or(coalesce(EpsIndDefContextId, '') <> '' AND NOT EpsIndDefContextId LIKE '%37'
                AND NOT EpsIndDefContextId LIKE '%00') AS corp
    FROM subscriber_snapshot WHERE MSISDN IS NOT NULL GROUP BY CDRtime, MSISDN
), c AS (
    SELECT CDRtime, count(*)::BIGINT AS total, count_if(volte)::BIGINT AS volte, count_if(vowifi)::BIGINT AS vowifi,
        count_if(five_g)::BIGINT AS five_g, count_if(roaming)::BIGINT AS roaming, count_if(local)::BIGINT AS local,
        count_if(fixed_fvno)::BIGINT AS fixed_fvno, count_if(ds)::BIGINT AS ds, count_if(d23)::BIGINT AS d23,
        greatest(0, count_if(ds) - count_if(d23) - count_if(d5))::BIGINT AS d4, count_if(d5)::BIGINT AS d5,
        count_if(corp)::BIGINT AS corp
    FROM f GROUP BY CDRtime
), l AS (
    SELECT CDRtime, 'Voice' AS category, 'Total Subscribers' AS metric, total AS n, total AS d FROM c
    UNION ALL SELECT CDRtime, 'Voice', 'VoLTE Subscribers', volte, total FROM c
    UNION ALL SELECT CDRtime, 'Voice', 'VoWiFi Subscribers', vowifi, total FROM c
    UNION ALL SELECT CDRtime, 'Voice', '5G Subscribers', five_g, total FROM c
    UNION ALL SELECT CDRtime, 'Roaming', 'Roaming Subscribers', roaming, total FROM c
    UNION ALL SELECT CDRtime, 'Roaming', 'Egypt/Local Subscribers', local, total FROM c
    UNION ALL SELECT CDRtime, 'Roaming', 'Fixed FVNO Subscribers', fixed_fvno, total FROM c
    UNION ALL SELECT CDRtime, 'Data SIMs', 'Total Data SIMs', ds, total FROM c
    UNION ALL SELECT CDRtime, 'Data SIMs', '2G/3G Data SIMs', d23, ds FROM c
    UNION ALL SELECT CDRtime, 'Data SIMs', '4G Data SIMs', d4, ds FROM c
    UNION ALL SELECT CDRtime, 'Data SIMs', '5G Data SIMs', d5, ds FROM c
    UNION ALL SELECT CDRtime, 'Data SIMs', 'Corporate Data', corp, total FROM c
)
SELECT CDRtime, category, metric, n AS subscribers,
    CASE WHEN d = 0 THEN NULL ELSE ((2000 * n + d) // (2 * d)) / 10.0::DOUBLE END AS pct
FROM l
)
UNION ALL SELECT CDRtime AS report_date, 'cs_service' AS section, NULL::VARCHAR AS category, service AS label,
    subscribers, pct FROM (
-- Daily circuit-switched service mix: distinct numbers per class, share of the date's class sum.
WITH r AS (
    SELECT CDRtime, MSISDN,
        CASE WHEN TICK = '201' THEN 'CS RPT'
             WHEN TICK = '205' THEN 'CS Call Screening'
             WHEN TICK = '203' THEN 'CS RPT + Call Screening'
             WHEN TICK = '190' AND coalesce(EpsProfileId, '') = '' THEN 'Normal CS Subscriber'
             WHEN TICK = '242' AND coalesce(PDPCP, '') = '' THEN 'PreActive Dial' END AS service
    FROM subscriber_snapshot WHERE MSISDN IS NOT NULL
), c AS (
    SELECT CDRtime, service, count(DISTINCT MSISDN)::BIGINT AS subscribers FROM r WHERE service IS NOT NULL
    GROUP BY CDRtime, service
)
SELECT CDRtime, service, subscribers,
    ((2000 * subscribers + s) // (2 * s)) / 10.0::DOUBLE AS pct
FROM (SELECT *, sum(subscribers) OVER (PARTITION BY CDRtime)::BIGINT AS s FROM c)
)
UNION ALL SELECT CDRtime AS report_date, 'network' AS section, NULL::VARCHAR AS category, network AS label,
    subscribers, pct FROM (
-- Daily network mix: distinct numbers per network class, share of the date's class sum.
WITH r AS (
    SELECT CDRtime, MSISDN,
        CASE WHEN coalesce(length(EpsProfileId) >= 3 AND (EpsProfileId LIKE '3%' OR EpsProfileId LIKE '5%')
                           AND EpsProfileId = PDPCP, false) THEN '5G'
             WHEN TICK = '215' THEN '4G VoLTE'
             WHEN TICK IN ('190', '201', '203', '205') AND coalesce(EpsProfileId, '') = '' THEN '2G/3G'
             WHEN TICK IN ('190', '201', '203', '205') THEN '4G' END AS network
    FROM subscriber_snapshot WHERE MSISDN IS NOT NULL
), c AS (
    SELECT CDRtime, network, count(DISTINCT MSISDN)::BIGINT AS subscribers FROM r WHERE network IS NOT NULL
    GROUP BY CDRtime, network
)
SELECT CDRtime, network, subscribers,
    ((2000 * subscribers + s) // (2 * s)) / 10.0::DOUBLE AS pct
FROM (SELECT *, sum(subscribers) OVER (PARTITION BY CDRtime)::BIGINT AS s FROM c)
)
UNION ALL SELECT CDRtime AS report_date, 'vowifi' AS section, NULL::VARCHAR AS category, access AS label,
    subscribers, pct FROM (
-- Daily VoWiFi access mix: distinct numbers per access class, share of the date's class sum.
WITH r AS (
    SELECT CDRtime, MSISDN,
        CASE WHEN EpsAccessRestriction = '0' AND PDPCP IN ('401', '405', '407', '412', '419', '420', '426', '467') THEN '4G + WiFi'
             WHEN EpsAccessRestriction = '0' AND PDPCP IN ('501', '505', '507', '512', '519', '520', '526', '567') THEN '5G + WiFi'
             WHEN EpsAccessRestriction = '32' THEN 'Data Only (No VoWiFi)'
             WHEN EpsAccessRestriction = '63' THEN 'All Data Barred' END AS access
    FROM subscriber_snapshot WHERE MSISDN IS NOT NULL
), c AS (
    SELECT CDRtime, access, count(DISTINCT MSISDN)::BIGINT AS subscribers FROM r WHERE access IS NOT NULL
    GROUP BY CDRtime, access
)
SELECT CDRtime, access, subscribers, ((2000 * subscribers + s) // (2 * s)) / 10.0::DOUBLE AS pct
FROM (SELECT *, sum(subscribers) OVER (PARTITION BY CDRtime)::BIGINT AS s FROM c)
)
UNION ALL SELECT CDRtime AS report_date, 'call_features' AS section, NULL::VARCHAR AS category, feature AS label,
    subscribers, pct FROM (
-- Daily call-feature adoption: numbers with the feature set to '1', share of the date's numbers.
WITH t AS (SELECT CDRtime, count(DISTINCT MSISDN)::BIGINT AS total FROM subscriber_snapshot
           WHERE MSISDN IS NOT NULL GROUP BY CDRtime),
f AS (
    SELECT CDRtime, 'CFU' AS feature, count(DISTINCT MSISDN) FILTER (WHERE CFU = '1')::BIGINT AS n FROM subscriber_snapshot GROUP BY CDRtime
    UNION ALL SELECT CDRtime, 'CFB', count(DISTINCT MSISDN) FILTER (WHERE CFB = '1') FROM subscriber_snapshot GROUP BY CDRtime
    UNION ALL SELECT CDRtime, 'HOLD', count(DISTINCT MSISDN) FILTER (WHERE HOLD = '1') FROM subscriber_snapshot GROUP BY CDRtime
    UNION ALL SELECT CDRtime, 'CAW', count(DISTINCT MSISDN) FILTER (WHERE CAW = '1') FROM subscriber_snapshot GROUP BY CDRtime
    UNION ALL SELECT CDRtime, 'MCN', count(DISTINCT MSISDN) FILTER (WHERE DCF = '1') FROM subscriber_snapshot GROUP BY CDRtime
    UNION ALL SELECT CDRtime, 'CLIR', count(DISTINCT MSISDN) FILTER (WHERE CLIR = '1') FROM subscriber_snapshot GROUP BY CDRtime
    UNION ALL SELECT CDRtime, 'COLP', count(DISTINCT MSISDN) FILTER (WHERE COLP = '1') FROM subscriber_snapshot GROUP BY CDRtime
)
SELECT f.CDRtime, feature, n::BIGINT AS subscribers,
    CASE WHEN total = 0 THEN NULL ELSE ((2000 * n + total) // (2 * total)) / 10.0::DOUBLE END AS pct
FROM f JOIN t USING (CDRtime)
)
UNION ALL SELECT CDRtime AS report_date, 'roaming_country' AS section, NULL::VARCHAR AS category, country AS label,
    subscribers, pct FROM (
-- Daily top ten visited countries by roaming numbers, share of the ten shown.
WITH rules(country, prefix) AS (VALUES
    ('Algeria', '19213'), ('Bahrain', '19973'), ('Ethiopia', '19251'), ('France', '1933'),
    ('Germany', '1949'), ('Iraq', '19964'), ('Italy', '1939'), ('Jordan', '19962'),
    ('Kuwait', '19965'), ('Lebanon', '19961'), ('Libya', '19218'), ('Morocco', '19212'),
    ('Netherlands', '1931'), ('Oman', '19968'), ('Palestine', '19972'), ('Qatar', '19974'),
    ('Saudi Arabia', '19966'), ('Spain', '1934'), ('Sudan', '19249'), ('Syria', '19963'),
    ('Tunisia', '19216'), ('UAE', '19971'), ('UK', '1944'), ('Yemen', '19967')
), r AS (
    SELECT s.CDRtime, s.MSISDN,
        (SELECT country FROM rules WHERE starts_with(s.VLRADD, prefix) ORDER BY length(prefix) DESC LIMIT 1) AS country
    FROM subscriber_snapshot s
    WHERE s.MSISDN IS NOT NULL AND coalesce(s.VLRADD, '') <> '' AND NOT s.VLRADD LIKE '1920117900%'
), c AS (
    SELECT CDRtime, country, count(DISTINCT MSISDN)::BIGINT AS subscribers FROM r WHERE country IS NOT NULL
    GROUP BY 1, 2
), k AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY CDRtime ORDER BY subscribers DESC, country) AS rk FROM c)
    WHERE rk <= 10
)
SELECT CDRtime, country, subscribers, ((2000 * subscribers + s) // (2 * s)) / 10.0::DOUBLE AS pct
FROM (SELECT *, sum(subscribers) OVER (PARTITION BY CDRtime)::BIGINT AS s FROM k)
)
UNION ALL SELECT CDRtime AS report_date, 'roaming_operator' AS section, NULL::VARCHAR AS category, country || ' - ' || operator AS label,
    subscribers, pct FROM (
-- Daily top ten visited networks by roaming numbers, share of the ten shown.
WITH operators(label, prefix) AS (VALUES
    ('Algeria - Mobilis', '19213661'),
    ('Algeria - Djezzy', '19213770'),
    ('Algeria - Ooredoo', '1921350'),
    ('Bahrain - STC', '1997333'),
    ('Bahrain - Zain', '1997336'),
    ('Bahrain - Batelco', '1997339'),
    ('Ethiopia - Ethio Telecom', '1925191'),
    ('France - Bouygues', '1933660'),
    ('France - Orange', '1933689'),
    ('France - SFR', '1933609'),
    ('France - Free', '1933695'),
    ('Germany - O2', '1949176'),
    ('Germany - O2', '1949172'),
    ('Germany - Telekom', '1949177'),
    ('Germany - Vodafone', '1949171'),
    ('India - Aircell', '199197'),
    ('India - Airtel', '199198'),
    ('India - Airtel', '1991981'),
    ('India - Tata', '199195'),
    ('India - Vodafone Idea', '199196'),
    ('Iraq - Asiacell', '199647701'),
    ('Iraq - Korek', '199647802'),
    ('Iraq - Zain', '1996475'),
    ('Italy - Wind Tre', '1939391'),
    ('Italy - Wind Tre', '1939339'),
    ('Italy - Wind Tre', '1939320'),
    ('Italy - TIM', '1939335'),
    ('Italy - TIM', '1939349'),
    ('Italy - TIM', '19393519'),
    ('Jordan - Orange', '1996279'),
    ('Jordan - Umniah', '1996277'),
    ('Jordan - Zain', '1996278'),
    ('Kuwait - STC', '19965500'),
    ('Kuwait - Zain', '1996596'),
    ('Kuwait - Ooredoo', '199656'),
    ('Lebanon - Alfa', '1996134'),
    ('Lebanon - Touch', '1996139'),
    ('Libya - Almadar', '1921891'),
    ('Libya - Libyana', '1921892'),
    ('Morocco - Orange', '192126639'),
    ('Morocco - Maroc Telecom', '19212661'),
    ('Morocco - inwi', '19212640'),
    ('Netherlands - KPN', '193165'),
    ('Netherlands - Vodafone', '193162'),
    ('Netherlands - T-Mobile', '193154'),
    ('Netherlands - T-Mobile', '193163'),
    ('Oman - Ooredoo', '1996895'),
    ('Oman - Omantel', '1996892'),
    ('Pakistan - Jazz', '1992345'),
    ('Pakistan - Jazz', '1992333'),
    ('Pakistan - Jazz', '1992321'),
    ('Pakistan - Jazz', '199231'),
    ('Pakistan - Zong', '1992300'),
    ('Palestine - Jawwal', '1997259'),
    ('Palestine - Ooredoo', '1997256'),
    ('Qatar - Ooredoo', '1997477'),
    ('Qatar - Vodafone', '1997455'),
    ('Saudi Arabia - STC', '1996650'),
    ('Saudi Arabia - Mobily', '1996656'),
    ('Saudi Arabia - Zain', '1996659'),
    ('Spain - Airtel', '19346404'),
    ('Spain - Movistar', '1934607'),
    ('Spain - Orange', '1934609'),
    ('Spain - Yoigo', '1934622'),
    ('Sudan - Zain', '1924991'),
    ('Sudan - Sudani', '1924912'),
    ('Sudan - Vivacell', '1924995'),
    ('Syria - Syriatel', '1996394'),
    ('Syria - MTN', '1996393'),
    ('Tunisia - Tunisie Telecom', '192165'),
    ('Tunisia - Ooredoo', '1921622'),
    ('Tunisia - Orange', '1921698'),
    ('Turkey - Turk Telekom', '1990505'),
    ('Turkey - Turkcell', '1990559'),
    ('Turkey - Vodafone', '1990532'),
    ('UAE - Etisalat', '1997150'),
    ('UAE - du', '1997155'),
    ('UK - O2', '19447781'),
    ('UK - O2', '19447953'),
    ('UK - EE', '19447782'),
    ('UK - EE', '19447802'),
    ('UK - Vodafone', '1944973'),
    ('UK - Vodafone', '1944385'),
    ('UK - Vodafone', '194478297'),
    ('UK - Vodafone', '19447624'),
    ('UK - Sure', '19447797'),
    ('Yemen - Sabafon', '1996771'),
    ('Yemen - MTN', '1996770')
), r AS (
    SELECT s.CDRtime, s.MSISDN,
        (SELECT label FROM operators WHERE starts_with(s.VLRADD, prefix) ORDER BY length(prefix) DESC LIMIT 1) AS label
    FROM subscriber_snapshot s
    WHERE s.MSISDN IS NOT NULL AND coalesce(s.VLRADD, '') <> '' AND NOT s.VLRADD LIKE '1920117900%'
), c AS (
    SELECT CDRtime, label, count(DISTINCT MSISDN)::BIGINT AS subscribers FROM r WHERE label IS NOT NULL GROUP BY 1, 2
), k AS (
    SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY CDRtime ORDER BY subscribers DESC, label) AS rk FROM c)
    WHERE rk <= 10
)
SELECT CDRtime, split_part(label, ' - ', 1) AS country, substr(label, strpos(label, ' - ') + 3) AS operator,
    subscribers, ((2000 * subscribers + s) // (2 * s)) / 10.0::DOUBLE AS pct
FROM (SELECT *, sum(subscribers) OVER (PARTITION BY CDRtime)::BIGINT AS s FROM k)
)
