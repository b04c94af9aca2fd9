SELECT fields[1] AS laus_code, fields[2] AS state_fips, fields[3] AS county_fips, fields[4] AS county_state,
       fields[5] AS year, fields[6] AS labor_force, fields[7] AS employed, fields[8] AS unemployed,
       fields[9] AS unemployment_rate, fields[10] AS fips
FROM {{csv_line_fields}}
WHERE line_no > 1 AND line_text <> ''
