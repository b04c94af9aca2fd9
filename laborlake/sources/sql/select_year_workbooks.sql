SELECT file_id, source_file, year::INTEGER AS file_year,
       CASE WHEN NOT ends_with(source_file, '.xlsx') THEN 'not_xlsx'
            WHEN NOT regexp_full_match(string_split(source_file, '/')[-1], 'laucnty[0-9][0-9]\.xlsx') THEN 'other_name'
            WHEN year IS NULL THEN 'out_of_range'
            WHEN file_id NOT IN (SELECT file_id FROM {{current_files}}) THEN 'superseded'
            ELSE 'selected' END AS status,
       octet_length(content) AS size_bytes
FROM workbook_files
LEFT JOIN range(1995, 2011) years(year) ON string_split(source_file, '/')[-1] = 'laucnty' || right(year::VARCHAR, 2) || '.xlsx'
