SELECT county_state,
       CASE WHEN coalesce(county_state, '') = '' THEN 'no_label'
            WHEN state IS NULL THEN 'no_separator'
            WHEN len(string_split(county_state, ', ')) > 2 THEN 'extra_pieces'
            WHEN state = '' THEN 'empty_state'
            ELSE 'unknown_code' END AS reason,
       count(*) AS row_count, min(year) AS first_year, max(year) AS last_year
FROM {{panel_rows}}
WHERE state_full IS NULL
GROUP BY ALL
