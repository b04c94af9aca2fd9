SELECT source_file, unnest(range(2, max(len(cells)) + 1))::INTEGER AS column_no,
       any_value(cells) FILTER (row_no = 3) AS captions, any_value(cells) FILTER (row_no = 4) AS years,
       any_value(cells) FILTER (row_no = 5) AS totals
FROM population_sheets
GROUP BY source_file
