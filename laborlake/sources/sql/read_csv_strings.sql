SELECT laus_code AS "LAUS_code", * EXCLUDE (laus_code)
FROM {{read_csv_as_text}}
