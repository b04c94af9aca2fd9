SELECT fips, year, rate, below + 1 AS national_rank, below / total AS share_below, (1 + 5 * below // total)::INTEGER AS quintile
FROM (
    SELECT *, rank() OVER (PARTITION BY year ORDER BY rate) - 1 AS below, count(*) OVER (PARTITION BY year) AS total
    FROM {{county_rates}}
)
