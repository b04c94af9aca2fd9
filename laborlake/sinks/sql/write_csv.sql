SELECT * REPLACE (
    nullif(laus_code, '') AS laus_code, nullif(state_fips, '') AS state_fips, nullif(county_fips, '') AS county_fips,
    nullif(county_state, '') AS county_state, nullif(fips, '') AS fips
)
FROM raw_employment
