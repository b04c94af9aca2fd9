SELECT year, laus_code, fips, state_fips, county_fips, state, state_full, county,
       labor_force, employed, unemployed, unemployment_rate
FROM (
    SELECT *, string_split(county_state, ', ')[1] AS county, string_split(county_state, ', ')[2] AS state
    FROM {{read_csv_typed}}
)
LEFT JOIN {{state_names}} USING (state)
