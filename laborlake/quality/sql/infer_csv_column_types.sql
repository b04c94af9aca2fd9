SELECT source_file, field_no::INTEGER AS field_no, count(field) AS value_count,
       CASE WHEN count(field) = 0 THEN 'empty'
            WHEN bool_and(regexp_full_match(field, '[+-]?[0-9]+')) THEN 'integer'
            WHEN bool_and(regexp_full_match(field, '[+-]?[0-9]+(\.[0-9]+)?')) THEN 'decimal'
            ELSE 'text' END AS inferred_type,
       CASE WHEN inferred_type = 'text' THEN 0 ELSE count(*) FILTER (regexp_matches(field, '^0[0-9]')) END AS zeros_lost
FROM (
    SELECT source_file, field_no, CASE WHEN line_no > 1 THEN fields[field_no] END AS field
    FROM (SELECT *, unnest(range(1, 11)) AS field_no FROM {{csv_line_fields}})
)
GROUP BY source_file, field_no
