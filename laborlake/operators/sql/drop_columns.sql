SELECT source_file, row_no, given[1] AS _c0, given[2] AS _c1, given[3] AS _c2, given[4] AS _c3, given[5] AS _c4,
       given[7] AS _c6, given[8] AS _c7, given[9] AS _c8, given[10] AS _c9, problem, rejected_cells
FROM {{sheet_fitting_rows}}
