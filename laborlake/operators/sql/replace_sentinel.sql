SELECT source_file, row_no, zeroed[1] AS laus_code, zeroed[2] AS state_fips, zeroed[3] AS county_fips,
       zeroed[4] AS county_state, zeroed[5] AS year, zeroed[7] AS labor_force, zeroed[8] AS employed,
       zeroed[9] AS unemployed, zeroed[10] AS unemployment_rate, problem, rejected_cells
FROM {{sheet_fitting_rows}}
