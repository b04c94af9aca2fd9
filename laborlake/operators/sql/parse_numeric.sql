WITH parsed AS (
    SELECT *,
           TRY_CAST(regexp_extract(year, '^ *[+-]?[0-9]+ *$') AS INTEGER) AS a,
           TRY_CAST(regexp_extract(labor_force, '^ *[+-]?[0-9]+ *$') AS BIGINT) AS b,
           TRY_CAST(regexp_extract(employed, '^ *[+-]?[0-9]+ *$') AS BIGINT) AS c,
           TRY_CAST(regexp_extract(unemployed, '^ *[+-]?[0-9]+ *$') AS BIGINT) AS d,
           TRY_CAST(regexp_extract(unemployment_rate, '^ *[+-]?[0-9]+(\.[0-9]+)? *$') AS DOUBLE) AS e,
           list_filter([
               if(a IS NULL, year, NULL), if(b IS NULL, labor_force, NULL), if(c IS NULL, employed, NULL),
               if(d IS NULL, unemployed, NULL), if(e IS NULL, unemployment_rate, NULL)
           ], lambda text: text IS NOT NULL) AS bad
    FROM {{replace_sentinel}}
)
SELECT * EXCLUDE (a, b, c, d, e, bad) REPLACE (
    a AS year, b AS labor_force, c AS employed, d AS unemployed, e AS unemployment_rate,
    if(len(bad) > 0, 'bad_number', problem) AS problem, if(len(bad) > 0, bad, rejected_cells) AS rejected_cells
)
FROM parsed
