SELECT * REPLACE (
    TRY_CAST(regexp_extract(year, '^[+-]?[0-9]+$') AS INTEGER) AS year,
    TRY_CAST(regexp_extract(labor_force, '^[+-]?[0-9]+$') AS INTEGER) AS labor_force,
    TRY_CAST(regexp_extract(employed, '^[+-]?[0-9]+$') AS INTEGER) AS employed,
    TRY_CAST(regexp_extract(unemployed, '^[+-]?[0-9]+$') AS INTEGER) AS unemployed,
    TRY_CAST(unemployment_rate AS FLOAT) AS unemployment_rate
)
FROM {{read_csv_as_text}}
