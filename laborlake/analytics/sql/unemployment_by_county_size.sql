WITH sizes AS (
    SELECT fips, max(population) AS population FROM raw_employment JOIN {{label_populations}} USING (county_state) GROUP BY fips
)
SELECT CASE WHEN population < 25000 THEN 'small' WHEN population < 250000 THEN 'medium'
            WHEN population IS NOT NULL THEN 'large' ELSE 'unknown' END AS size_class,
       year, count(*) AS counties, sum(labor_force)::BIGINT AS labor_force, sum(unemployed)::BIGINT AS unemployed,
       100 * sum(unemployed) / sum(labor_force) AS rate
FROM {{county_counts}}
LEFT JOIN sizes USING (fips)
GROUP BY size_class, year
