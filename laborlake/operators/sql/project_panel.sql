SELECT year, laus_code, fips, state_fips, county_fips, state, state_full, county,
       labor_force, employed, unemployed, unemployment_rate
FROM {{panel_rows}}
