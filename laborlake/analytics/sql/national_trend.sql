WITH counts AS {{county_counts}}
SELECT own.year, count(*) AS counties, sum(own.labor_force)::BIGINT AS labor_force, sum(own.unemployed)::BIGINT AS unemployed,
       100 * sum(own.unemployed) / sum(own.labor_force) AS rate, count(earlier.fips) AS matched_counties,
       100 * (sum(own.labor_force) FILTER (earlier.fips IS NOT NULL) - sum(earlier.labor_force))
           / sum(earlier.labor_force) AS matched_growth_pct
FROM counts own
LEFT JOIN counts earlier ON earlier.fips = own.fips AND earlier.year = own.year::BIGINT - 1
GROUP BY own.year
