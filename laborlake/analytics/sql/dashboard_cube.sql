SELECT CASE grouping(state_fips, year) WHEN 0 THEN 'state_year' WHEN 1 THEN 'state' WHEN 2 THEN 'year' ELSE 'all' END AS grain,
       state_fips, year, count(DISTINCT fips) AS counties, sum(labor_force)::BIGINT AS labor_force,
       sum(unemployed)::BIGINT AS unemployed, 100 * sum(unemployed) / sum(labor_force) AS rate
FROM {{county_counts}}
GROUP BY CUBE (state_fips, year)
