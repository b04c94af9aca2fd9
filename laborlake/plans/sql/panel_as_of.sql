WITH latest AS (
    FROM employment_revisions
    WHERE fips IS NOT NULL AND year IS NOT NULL AND epoch_us(received_at) < epoch_us(TIMESTAMP '2023-04-15 12:00:00')
    QUALIFY row_number() OVER (PARTITION BY fips, year ORDER BY released_at DESC, revision_id DESC) = 1
), revised AS (
    SELECT *, string_split(county_state, ', ')[1] AS county, string_split(county_state, ', ')[2] AS state
    FROM (FROM raw_employment ANTI JOIN latest USING (fips, year) UNION ALL BY NAME FROM latest WHERE NOT withdrawn)
)
SELECT year, fips, state_fips, county_fips, state, state_full, county,
       labor_force, employed, unemployed, unemployment_rate, revision_id
FROM revised LEFT JOIN {{state_names}} USING (state)
