WITH coded AS (
    SELECT year, fips, state_fips, county_state,
           CASE WHEN county_state = 'District of Columbia' THEN 'DC' WHEN state_full IS NOT NULL THEN state END AS own
    FROM {{panel_rows}}
), usual AS (
    SELECT state_fips, own AS usual
    FROM coded
    WHERE own IS NOT NULL
    GROUP BY state_fips, own
    QUALIFY row_number() OVER (PARTITION BY state_fips ORDER BY count(*) DESC, own) = 1
)
SELECT year, fips, state_fips, county_state, names.state, names.state_full,
       CASE WHEN own IS NOT NULL THEN 'label' WHEN usual IS NOT NULL THEN 'code' ELSE 'none' END AS state_source
FROM coded
LEFT JOIN usual USING (state_fips)
LEFT JOIN {{state_names}} names ON names.state = coalesce(own, usual)
