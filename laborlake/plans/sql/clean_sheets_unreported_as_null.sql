SELECT source_file, row_no, nulled[1] AS laus_code, nulled[2] AS state_fips, nulled[3] AS county_fips,
       nulled[4] AS county_state, nulled[5]::INTEGER AS year, nulled[7]::BIGINT AS labor_force,
       nulled[8]::BIGINT AS employed, nulled[9]::BIGINT AS unemployed, nulled[10]::DOUBLE AS unemployment_rate,
       nulled[2] || nulled[3] AS fips, list_contains(cells[7:10], 'N.A.') AS unreported
FROM {{sheet_data_rows}}
WHERE len(cells) = 10 AND NOT bad_number
