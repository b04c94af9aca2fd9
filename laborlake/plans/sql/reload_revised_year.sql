WITH sound AS (
    SELECT * EXCLUDE (source_file, is_faulty)
    FROM {{sheet_raw_rows}}
    WHERE string_split(source_file, '/')[-1] = 'laucnty21.xlsx'
    QUALIFY NOT bool_or(is_faulty OR coalesce(year <> 2021, false)) OVER (PARTITION BY source_file)
), reissued AS (
    SELECT * FROM sound WHERE year IS NOT NULL
)
SELECT * FROM raw_employment WHERE year IS DISTINCT FROM 2021 OR NOT EXISTS (FROM reissued)
UNION ALL
SELECT * FROM reissued
