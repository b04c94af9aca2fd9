SELECT fips, year, max(unemployment_rate) AS rate
FROM raw_employment
WHERE fips IS NOT NULL AND year IS NOT NULL AND labor_force > 0 AND unemployment_rate BETWEEN 0 AND 100
GROUP BY fips, year
