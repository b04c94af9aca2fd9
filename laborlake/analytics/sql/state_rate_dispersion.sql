WITH kept AS (
    SELECT left(fips, 2) AS state_fips, year, unemployment_rate AS rate, labor_force
    FROM raw_employment
    WHERE fips IS NOT NULL AND year IS NOT NULL AND labor_force > 0 AND unemployment_rate BETWEEN 0 AND 100
    QUALIFY row_number() OVER (PARTITION BY fips, year ORDER BY unemployment_rate DESC, labor_force DESC) = 1
)
SELECT state_fips, year, count(*) AS counties, min(rate) AS min_rate,
       (quantile_disc(rate, 0.5) - quantile_disc(-rate, 0.5)) / 2 AS median_rate, max(rate) AS max_rate,
       min(rate) FILTER (2 * at_or_below >= total) AS worker_median_rate
FROM (
    SELECT *, sum(labor_force) OVER (PARTITION BY state_fips, year ORDER BY rate) AS at_or_below,
           sum(labor_force) OVER (PARTITION BY state_fips, year) AS total
    FROM kept
)
GROUP BY state_fips, year
