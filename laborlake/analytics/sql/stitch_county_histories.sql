SELECT county_id, year, labor_force, unemployed, fips, 100 * unemployed::DOUBLE / labor_force AS rate
FROM {{county_counts}}
JOIN {{link_recoded_counties}} USING (fips)
QUALIFY row_number() OVER (PARTITION BY county_id, year ORDER BY labor_force DESC, unemployed DESC, fips DESC) = 1
