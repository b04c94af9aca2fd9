SELECT source_file, row_no, nullif(cells[1], '') AS area, nullif(cells[2], '') AS base_2020,
       nullif(cells[3], '') AS estimate_2020, nullif(cells[4], '') AS estimate_2021, cells
FROM population_sheets
WHERE row_no > 5 AND CASE WHEN last_row_no < 3153 THEN row_no <= last_row_no - 5 ELSE row_no NOT BETWEEN 3149 AND 3153 END
