SELECT *,
       list_transform(
           regexp_extract_all(line_text || ',', '((?:"[^"]*"|[^,"])*),', 1),
           lambda f: nullif(CASE WHEN f LIKE '"%"' THEN replace(f[2:-2], '""', '"') ELSE f END, '')
       ) AS fields
FROM employment_csv_lines
