SELECT *
FROM raw_employment
WHERE fips IS NOT NULL AND year IS NOT NULL
QUALIFY row_number() OVER (
    PARTITION BY fips, year
    ORDER BY labor_force DESC NULLS LAST, unemployed DESC NULLS LAST, employed DESC NULLS LAST,
             unemployment_rate DESC NULLS LAST, county_state DESC NULLS LAST, laus_code DESC NULLS LAST,
             state_fips DESC NULLS LAST, county_fips DESC NULLS LAST
) = 1
