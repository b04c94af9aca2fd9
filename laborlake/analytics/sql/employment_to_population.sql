SELECT fips, county_state, employed, population, 100 * employed::DOUBLE / population AS employed_per_100
FROM raw_employment
LEFT JOIN {{label_populations}} USING (county_state)
WHERE year = 2021 AND fips IS NOT NULL AND county_state IS NOT NULL AND employed > 0
QUALIFY row_number() OVER (PARTITION BY fips ORDER BY employed DESC, county_state DESC) = 1
