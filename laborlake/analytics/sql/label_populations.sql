SELECT county_state, max(TRY_CAST(cells[4] AS BIGINT)) AS population
FROM (SELECT DISTINCT county_state FROM raw_employment)
JOIN {{state_names}} ON right(county_state, 4) = ', ' || state
JOIN population_sheets ON cells[1] = '.' || county_state[:-3] || state_full
WHERE row_no > 5 AND regexp_full_match(cells[4], '[0-9]{1,18}') AND TRY_CAST(cells[4] AS BIGINT) > 0
GROUP BY county_state
