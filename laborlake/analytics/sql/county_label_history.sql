WITH labels AS (
    SELECT fips, year, min(county_state) AS county_state
    FROM raw_employment
    WHERE fips IS NOT NULL AND year IS NOT NULL AND county_state <> ''
    GROUP BY fips, year
), runs AS (
    SELECT *, row_number() OVER (PARTITION BY fips ORDER BY year)
              - row_number() OVER (PARTITION BY fips, county_state ORDER BY year) AS run
    FROM labels
)
SELECT fips, (row_number() OVER (PARTITION BY fips ORDER BY min(year)))::INTEGER AS version_no, county_state,
       min(year) AS first_year, max(year) AS last_year, max(year) = max(max(year)) OVER (PARTITION BY fips) AS is_current
FROM runs
GROUP BY fips, county_state, run
