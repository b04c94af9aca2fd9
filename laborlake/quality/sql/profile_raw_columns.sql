WITH cells AS (
    SELECT year, unnest(['laus_code', 'state_fips', 'county_fips', 'county_state', 'fips']) AS column_name,
           unnest([laus_code, state_fips, county_fips, county_state, fips]) AS text, '' AS blank
    FROM raw_employment
    UNION ALL
    SELECT year, unnest(['labor_force', 'employed', 'unemployed']), unnest([labor_force, employed, unemployed])::VARCHAR, '0'
    FROM raw_employment
    UNION ALL
    SELECT year, 'unemployment_rate', CASE WHEN unemployment_rate = 0 THEN '0' ELSE unemployment_rate::VARCHAR END, '0'
    FROM raw_employment
)
SELECT year, column_name, count(*) AS row_count, count(*) - count(text) AS null_count,
       count(*) FILTER (text = blank) AS empty_or_zero_count, count(DISTINCT text) AS distinct_count
FROM cells
GROUP BY year, column_name
