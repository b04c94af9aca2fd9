-- Data rows whose cells are withheld, and kept apart, unless there are exactly ten.
SELECT source_file, row_no,
       CASE WHEN len(cells) = 10 THEN list_transform(cells, lambda c: nullif(c, '')) END AS given,
       list_transform(given, lambda c: CASE WHEN c = 'N.A.' THEN '0' ELSE c END) AS zeroed,
       CASE WHEN len(cells) <> 10 THEN 'wrong_width' END AS problem,
       CASE WHEN len(cells) <> 10 THEN cells END AS rejected_cells
FROM employment_sheets
WHERE row_no BETWEEN 7 AND last_row_no - 3
