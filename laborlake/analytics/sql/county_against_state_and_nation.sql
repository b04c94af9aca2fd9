SELECT fips, year, state_fips, 100 * unemployed::DOUBLE / labor_force AS county_rate,
       100 * sum(unemployed) OVER state / sum(labor_force) OVER state AS state_rate,
       100 * sum(unemployed) OVER nation / sum(labor_force) OVER nation AS national_rate,
       labor_force / sum(labor_force) OVER state AS state_share
FROM {{county_counts}}
WINDOW state AS (PARTITION BY state_fips, year), nation AS (PARTITION BY year)
