SELECT source_file, row_no, given[1] AS laus_code, given[2] AS state_fips, given[3] AS county_fips,
       given[4] AS county_state, given[5] AS year, given[7] AS labor_force, given[8] AS employed,
       given[9] AS unemployed, given[10] AS unemployment_rate, problem, rejected_cells
FROM {{sheet_fitting_rows}}
