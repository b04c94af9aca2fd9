SELECT *
FROM workbook_files
QUALIFY row_number() OVER (PARTITION BY source_file ORDER BY modified_at DESC, file_id DESC) = 1
