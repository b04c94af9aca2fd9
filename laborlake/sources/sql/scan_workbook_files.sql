SELECT source_file, octet_length(content) AS size_bytes, md5(content) AS md5
FROM {{current_files}}
WHERE ends_with(source_file, '.xlsx')
