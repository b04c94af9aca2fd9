WITH present AS (
    SELECT fips, year, coalesce(bool_or(labor_force > 0), false) AS reported
    FROM raw_employment
    WHERE fips IS NOT NULL AND year BETWEEN 1990 AND 2021
    GROUP BY fips, year
), expected AS (
    SELECT fips, unnest(generate_series(min(year), max(year)))::INTEGER AS year FROM present GROUP BY fips
)
SELECT left(fips, 2) AS state_fips, year, count(*) AS expected_counties, count(*) FILTER (reported) AS reported_counties,
       count(*) FILTER (NOT reported) AS unreported_counties, count(*) FILTER (reported IS NULL) AS absent_counties
FROM expected LEFT JOIN present USING (fips, year)
GROUP BY ALL
