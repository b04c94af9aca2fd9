SELECT year, state_fips, count(*) FILTER (year IS DISTINCT FROM 2021) AS rows_before, count(*) AS rows_after
FROM raw_employment
GROUP BY year, state_fips
