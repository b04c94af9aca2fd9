SELECT fips, year, labor_force, unemployed
FROM raw_employment
WHERE fips IS NOT NULL AND year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fips, year ORDER BY labor_force DESC NULLS LAST, unemployed DESC NULLS LAST) = 1
