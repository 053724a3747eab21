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
