SELECT pieces.*, names.state_full
FROM (
    SELECT *, string_split(county_state, ', ')[1] AS county, string_split(county_state, ', ')[2] AS state
    FROM raw_employment
) pieces
LEFT JOIN {{state_names}} names USING (state)
