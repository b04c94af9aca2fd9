WITH reported AS (
    SELECT DISTINCT fips, year FROM raw_employment WHERE fips IS NOT NULL AND year IS NOT NULL AND labor_force > 0
)
SELECT fips, earlier.year + 1 AS first_year, min(later.year) - 1 AS last_year,
       TRY_CAST(last_year::BIGINT - first_year + 1 AS INTEGER) AS year_count
FROM reported earlier JOIN reported later USING (fips)
WHERE later.year > earlier.year
GROUP BY fips, earlier.year
HAVING min(later.year) > earlier.year + 1
