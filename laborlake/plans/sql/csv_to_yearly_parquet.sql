WITH lines AS (
    SELECT fields, list_transform(fields[5:8], lambda f: regexp_replace(f, '(.)\.0$', '\1')) AS whole
    FROM {{csv_line_fields}}
    WHERE line_no > 1 AND regexp_full_match(line_text || ',', '(("([^"]|"")*"|[^,"]*),){10}')
)
SELECT fields[1] AS laus_code, fields[2] AS state_fips, fields[3] AS county_fips, fields[4] AS county_state,
       whole[1]::INTEGER AS year, whole[2]::BIGINT AS labor_force, whole[3]::BIGINT AS employed,
       whole[4]::BIGINT AS unemployed, fields[9]::DOUBLE AS unemployment_rate, fields[10] AS fips
FROM lines
WHERE len(list_filter(whole, lambda f: f IS NOT NULL
                      AND NOT (regexp_full_match(f, ' *[+-]?[0-9]+ *') AND TRY_CAST(f AS BIGINT) IS NOT NULL))) = 0
  AND TRY_CAST(coalesce(whole[1], '0') AS INTEGER) IS NOT NULL
  AND coalesce(regexp_full_match(fields[9], ' *[+-]?[0-9]+(\.[0-9]+)? *'), true)
