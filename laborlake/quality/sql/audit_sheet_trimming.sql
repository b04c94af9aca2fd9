SELECT source_file, row_no,
       CASE WHEN is_county AND row_no < 7 THEN 'lost_in_banner'
            WHEN is_county AND NOT is_kept THEN 'lost_in_footer'
            WHEN is_kept AND len(list_filter(cells, lambda c: c <> '')) = 0 THEN 'blank_kept'
            WHEN is_kept AND NOT is_county THEN 'text_kept' END AS issue,
       cells[1] AS first_cell
FROM (
    SELECT *, row_no BETWEEN 7 AND last_row_no - 3 AS is_kept,
           len(list_filter(cells[2:3], lambda c: regexp_full_match(c, '[0-9]+'))) > 0 AS is_county
    FROM employment_sheets
)
WHERE issue IS NOT NULL
