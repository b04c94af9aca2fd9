SELECT * FROM employment_sheets WHERE last_row_no - row_no >= 3
