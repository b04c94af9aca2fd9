SELECT fips, year, count(*) AS row_count, count(DISTINCT raw_employment) AS distinct_rows,
       count(DISTINCT raw_employment) > 1 AS conflicting,
       min(labor_force) AS min_labor_force, max(labor_force) AS max_labor_force
FROM raw_employment
WHERE fips IS NOT NULL AND year IS NOT NULL
GROUP BY fips, year
HAVING count(*) > 1
