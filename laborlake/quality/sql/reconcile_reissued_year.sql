WITH stored AS (
    SELECT fips, labor_force, unemployed
    FROM {{published_figures}}
    WHERE year = 2021
), listed AS (
    SELECT cells[2] || cells[3] AS fips, TRY_CAST(zeroed[7] AS BIGINT) AS labor_force, TRY_CAST(zeroed[9] AS BIGINT) AS unemployed
    FROM {{sheet_data_rows}}
    WHERE len(cells) = 10 AND cells[5] = '2021' AND fips IS NOT NULL
      AND len(list_filter([zeroed[7], zeroed[9]], lambda c: c IS NOT NULL
                          AND NOT (regexp_full_match(c, ' *[+-]?[0-9]+ *') AND TRY_CAST(c AS BIGINT) IS NOT NULL))) = 0
), reissued AS (
    SELECT * FROM listed
    QUALIFY row_number() OVER (PARTITION BY fips ORDER BY labor_force DESC NULLS LAST, unemployed DESC NULLS LAST) = 1
)
SELECT fips, stored.labor_force AS old_labor_force, reissued.labor_force AS new_labor_force,
       stored.unemployed AS old_unemployed, reissued.unemployed AS new_unemployed,
       CASE WHEN stored.fips IS NULL THEN 'added'
            WHEN reissued.fips IS NULL THEN 'removed'
            WHEN stored.labor_force IS NOT DISTINCT FROM reissued.labor_force
                 AND stored.unemployed IS NOT DISTINCT FROM reissued.unemployed THEN 'same'
            ELSE 'changed' END AS status
FROM stored FULL JOIN reissued USING (fips)
