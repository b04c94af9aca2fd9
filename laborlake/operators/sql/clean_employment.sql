SELECT source_file, row_no, kept[1] AS laus_code, kept[2] AS state_fips, kept[3] AS county_fips, kept[4] AS county_state,
       kept[5]::INTEGER AS year, kept[7]::BIGINT AS labor_force, kept[8]::BIGINT AS employed,
       kept[9]::BIGINT AS unemployed, kept[10]::DOUBLE AS unemployment_rate, kept[2] || kept[3] AS fips,
       nullif(verdict, 'ok') AS problem, CASE WHEN verdict <> 'ok' THEN cells END AS rejected_cells
FROM (
    SELECT *, CASE WHEN verdict = 'ok' THEN list_transform(cells, lambda c: if(c = 'N.A.', '0', nullif(c, ''))) END AS kept
    FROM employment_sheets JOIN {{sheet_verdicts}} USING (source_file)
    WHERE row_no BETWEEN 7 AND last_row_no - 3
)
