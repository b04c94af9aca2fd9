WITH counts AS {{county_counts}}, states AS (
    SELECT state_fips, year, 100 * sum(unemployed) / sum(labor_force) AS rate FROM counts GROUP BY state_fips, year
), matched AS (
    SELECT own.state_fips, own.year,
           100 * own.unemployed::DOUBLE / own.labor_force AS new_rate,
           100 * earlier.unemployed::DOUBLE / earlier.labor_force AS old_rate,
           own.labor_force / sum(own.labor_force) OVER state AS new_weight,
           earlier.labor_force / sum(earlier.labor_force) OVER state AS old_weight,
           100 * sum(own.unemployed) OVER state / sum(own.labor_force) OVER state AS new_matched_rate,
           100 * sum(earlier.unemployed) OVER state / sum(earlier.labor_force) OVER state AS old_matched_rate
    FROM counts own
    JOIN counts earlier ON earlier.fips = own.fips AND earlier.year = own.year::BIGINT - 1
    WINDOW state AS (PARTITION BY own.state_fips, own.year)
)
SELECT own.state_fips, own.year, own.rate, own.rate - earlier.rate AS rate_change,
       coalesce(sum(old_weight * (new_rate - old_rate)), 0) AS within_counties,
       coalesce(sum((new_weight - old_weight) * new_rate), 0) AS between_counties,
       (own.rate - coalesce(min(new_matched_rate), 0)) - (earlier.rate - coalesce(min(old_matched_rate), 0)) AS coverage
FROM states own
JOIN states earlier ON earlier.state_fips = own.state_fips AND earlier.year = own.year::BIGINT - 1
LEFT JOIN matched ON matched.state_fips = own.state_fips AND matched.year = own.year
GROUP BY own.state_fips, own.year, own.rate, earlier.rate
