SELECT * REPLACE (
    nullif(laus_code, '') AS laus_code, nullif(fips, '') AS fips, nullif(state_fips, '') AS state_fips,
    nullif(county_fips, '') AS county_fips, nullif(state, '') AS state, nullif(county, '') AS county
)
FROM {{project_panel}}
