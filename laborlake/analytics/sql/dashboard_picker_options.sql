SELECT 'state' AS picker, nullif(state, '') AS option_text, count(*) AS row_count, count(DISTINCT fips) AS counties
FROM {{panel_rows}}
GROUP BY option_text
UNION ALL
SELECT 'year', year::VARCHAR, count(*), count(DISTINCT fips) FROM raw_employment GROUP BY year
