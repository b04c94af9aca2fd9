SELECT * FROM employment_sheets WHERE row_no >= 7
