SELECT source_file, max(len(cells))::INTEGER AS width,
       CASE WHEN width < 6 OR bool_or(row_no = 1 AND cells[6] <> '') THEN 'no_spacer'
            WHEN bool_or(len(cells) <> 10) THEN 'wrong_width'
            WHEN source_file IN (SELECT source_file FROM {{sheet_data_rows}} WHERE bad_number) THEN 'bad_number'
            ELSE 'ok' END AS verdict,
       count(*) FILTER (row_no NOT BETWEEN 7 AND last_row_no - 3) AS trimmed_rows
FROM employment_sheets
GROUP BY source_file
