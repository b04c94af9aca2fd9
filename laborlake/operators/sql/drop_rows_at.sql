SELECT * FROM population_sheets WHERE row_no NOT BETWEEN 2 AND 5 AND row_no NOT BETWEEN 3149 AND 3153
