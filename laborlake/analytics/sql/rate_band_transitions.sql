WITH bands AS (
    SELECT fips, year, CASE WHEN rate < 4 THEN 1 WHEN rate < 6 THEN 2 WHEN rate < 8 THEN 3 WHEN rate < 10 THEN 4 ELSE 5 END AS band
    FROM {{county_rates}}
)
SELECT own.year, earlier.band AS from_band, own.band AS to_band, count(*) AS counties,
       count(*) / sum(count(*)) OVER (PARTITION BY own.year, earlier.band) AS share
FROM bands own
JOIN bands earlier ON earlier.fips = own.fips AND earlier.year = own.year::BIGINT - 1
GROUP BY own.year, earlier.band, own.band
