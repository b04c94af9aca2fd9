-- Data rows with their cells as given, with the marker as zero and with the marker as null.
SELECT *,
       NOT coalesce(regexp_full_match(zeroed[5], ' *[+-]?[0-9]+ *') AND TRY_CAST(coalesce(zeroed[5], '0') AS INTEGER) IS NOT NULL, true)
       OR len(list_filter(zeroed[7:9], lambda c: c IS NOT NULL
                          AND NOT (regexp_full_match(c, ' *[+-]?[0-9]+ *') AND TRY_CAST(c AS BIGINT) IS NOT NULL))) > 0
       OR NOT coalesce(regexp_full_match(zeroed[10], ' *[+-]?[0-9]+(\.[0-9]+)? *'), true) AS bad_number
FROM (
    SELECT source_file, row_no,
           list_transform(cells, lambda c: nullif(c, '')) AS cells,
           list_transform(cells, lambda c: CASE WHEN c = 'N.A.' THEN '0' ELSE nullif(c, '') END) AS zeroed,
           list_transform(cells, lambda c: nullif(nullif(c, ''), 'N.A.')) AS nulled
    FROM employment_sheets
    WHERE row_no BETWEEN 7 AND last_row_no - 3
)
