WITH best AS (
    SELECT *, count(*) OVER (PARTITION BY fips, year) AS candidates,
           string_split(county_state, ', ')[1] AS county, string_split(county_state, ', ')[2] AS state
    FROM (FROM {{unify_raw_number_types}} UNION ALL BY NAME SELECT *, 'csv' AS origin FROM {{csv_to_yearly_parquet}})
    WHERE fips IS NOT NULL AND year IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY fips, year
        ORDER BY coalesce(labor_force > 0, false) DESC, list_position(['raw', 'csv', 'legacy'], origin),
                 labor_force DESC, unemployed DESC, employed DESC, unemployment_rate DESC,
                 county_state DESC, state_fips DESC, county_fips DESC
    ) = 1
)
SELECT year, fips, state_fips, county_fips, state, state_full, county,
       labor_force, employed, unemployed, unemployment_rate, origin, candidates
FROM best LEFT JOIN {{state_names}} USING (state)
