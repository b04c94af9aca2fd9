SELECT fips, year, max(employed) AS employed
FROM raw_employment
WHERE fips IS NOT NULL AND year IS NOT NULL AND employed > 0
GROUP BY fips, year
