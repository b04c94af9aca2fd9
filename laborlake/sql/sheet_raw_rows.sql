SELECT source_file, bad_number OR len(cells) <> 10 AS is_faulty,
       zeroed[1] AS laus_code, zeroed[2] AS state_fips, zeroed[3] AS county_fips, zeroed[4] AS county_state,
       TRY_CAST(zeroed[5] AS INTEGER) AS year, TRY_CAST(zeroed[7] AS BIGINT) AS labor_force,
       TRY_CAST(zeroed[8] AS BIGINT) AS employed, TRY_CAST(zeroed[9] AS BIGINT) AS unemployed,
       TRY_CAST(zeroed[10] AS DOUBLE) AS unemployment_rate, zeroed[2] || zeroed[3] AS fips
FROM {{sheet_data_rows}}
