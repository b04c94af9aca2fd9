SELECT source_file, line_no,
       CASE WHEN line_no = 1 THEN
                CASE WHEN line_text <> 'LAUS_code,state_fips,county_fips,county_state,year,labor_force,employed,unemployed,unemployment_rate,fips'
                     THEN 'bad_header' END
            WHEN line_text = '' THEN 'empty_line'
            WHEN NOT regexp_full_match(line_text, '[^"]*("[^"]*"[^"]*)*') THEN 'bad_quoting'
            WHEN len(fields) <> 10 THEN 'field_count'
            WHEN len(list_filter(fields[5:8], lambda f: f IS NOT NULL
                                 AND NOT (regexp_full_match(f, '[+-]?[0-9]+') AND TRY_CAST(f AS INTEGER) IS NOT NULL))) > 0
                 OR NOT regexp_full_match(fields[9], '[+-]?[0-9]+(\.[0-9]+)?') THEN 'bad_number' END AS problem,
       line_text
FROM {{csv_line_fields}}
WHERE problem IS NOT NULL
