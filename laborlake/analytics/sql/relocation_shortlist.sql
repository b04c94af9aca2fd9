SELECT state_fips, (row_number() OVER (PARTITION BY state_fips ORDER BY five_year_rate, fips))::INTEGER AS place,
       fips, five_year_rate, latest AS labor_force, latest - earliest AS labor_force_gain
FROM (
    SELECT state_fips, fips, 100 * sum(unemployed) / sum(labor_force) AS five_year_rate,
           arg_min(labor_force, year) AS earliest, arg_max(labor_force, year) AS latest
    FROM {{county_counts}}
    WHERE year BETWEEN 2017 AND 2021
    GROUP BY state_fips, fips
    HAVING count(*) = 5
)
WHERE latest >= 10000 AND latest > earliest
QUALIFY place <= 10
