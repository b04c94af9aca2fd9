SELECT fips, year, labor_force, unemployed, left(fips, 2) AS state_fips
FROM raw_employment
WHERE fips IS NOT NULL AND year IS NOT NULL AND labor_force > 0 AND unemployed >= 0
QUALIFY row_number() OVER (PARTITION BY fips, year ORDER BY labor_force DESC, unemployed DESC) = 1
