-- All pairs of domains whose names share 80% of their trigrams.
WITH named AS (
    SELECT
        primary_domain AS domain,
        first(primary_name ORDER BY company_id, primary_name)
            .regexp_replace('[^A-Za-z0-9]', '', 'g')
            .lower() AS name
    FROM ${live_company}
    WHERE primary_domain <> '' AND primary_name IS NOT NULL
    GROUP BY primary_domain
),
gram AS (
    SELECT *, count(*) OVER (PARTITION BY domain) AS size
    FROM (
        SELECT DISTINCT domain, substr(name, place, 3) AS trigram
        FROM named, range(1, length(name) - 1) AS places(place)
    )
)
SELECT
    a.domain AS domain_a,
    b.domain AS domain_b,
    count(*) / (a.size + b.size - count(*)) AS similarity
FROM gram AS a JOIN gram AS b USING (trigram)
WHERE a.domain < b.domain
GROUP BY a.domain, b.domain, a.size, b.size
HAVING similarity >= 0.8
