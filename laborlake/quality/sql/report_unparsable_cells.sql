SELECT source_file, row_no, column_name, cell_text
FROM (
    SELECT source_file, row_no,
           unnest(['year', 'labor_force', 'employed', 'unemployed', 'unemployment_rate']) AS column_name,
           unnest([cells[5], cells[7], cells[8], cells[9], cells[10]]) AS cell_text
    FROM {{sheet_data_rows}}
    WHERE len(cells) = 10
)
WHERE cell_text <> 'N.A.' AND NOT CASE column_name
    WHEN 'unemployment_rate' THEN regexp_full_match(cell_text, ' *[+-]?[0-9]+(\.[0-9]+)? *')
    WHEN 'year' THEN regexp_full_match(cell_text, ' *[+-]?[0-9]+ *') AND TRY_CAST(cell_text AS INTEGER) IS NOT NULL
    ELSE regexp_full_match(cell_text, ' *[+-]?[0-9]+ *') AND TRY_CAST(cell_text AS BIGINT) IS NOT NULL END
