-- Every snapshot row labelled with the visited country and network of its VLRADD prefix (longest match).
WITH countries(country, prefix) AS (VALUES
    ('Algeria', '19213'),
    ('Bahrain', '19973'),
    ('Ethiopia', '19251'),
    ('France', '1933'),
    ('Germany', '1949'),
    ('Iraq', '19964'),
    ('Italy', '1939'),
    ('Jordan', '19962'),
    ('Kuwait', '19965'),
    ('Lebanon', '19961'),
    ('Libya', '19218'),
    ('Morocco', '19212'),
    ('Netherlands', '1931'),
    ('Oman', '19968'),
    ('Palestine', '19972'),
    ('Qatar', '19974'),
    ('Saudi Arabia', '19966'),
    ('Spain', '1934'),
    ('Sudan', '19249'),
    ('Syria', '19963'),
    ('Tunisia', '19216'),
    ('UAE', '19971'),
    ('UK', '1944'),
    ('Yemen', '19967')
), operators(label, prefix) AS (VALUES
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
)
SELECT s.mscid, s.CDRtime, s.source_file, s.VLRADD,
    (SELECT country FROM countries WHERE starts_with(s.VLRADD, prefix) ORDER BY length(prefix) DESC LIMIT 1) AS country,
    (SELECT label FROM operators WHERE starts_with(s.VLRADD, prefix) ORDER BY length(prefix) DESC LIMIT 1) AS operator
FROM subscriber_snapshot s
