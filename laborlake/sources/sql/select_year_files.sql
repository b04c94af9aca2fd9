SELECT file_id, source_file, year::INTEGER AS file_year
FROM workbook_files
JOIN range(1990, 2022) years(year) ON string_split(source_file, '/')[-1] = 'laucnty' || right(year::VARCHAR, 2) || '.xlsx'
