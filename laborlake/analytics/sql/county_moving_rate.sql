WITH rates AS {{county_rates}}
SELECT own.fips, own.year, own.rate,
       (count(*) FILTER (other.year >= own.year::BIGINT - 4))::INTEGER AS years_used,
       avg(other.rate ORDER BY other.year) FILTER (other.year >= own.year::BIGINT - 4) AS moving_rate,
       coalesce(own.rate > max(other.rate) FILTER (other.year < own.year), false) AS record_high
FROM rates own
JOIN rates other ON other.fips = own.fips AND other.year <= own.year
GROUP BY own.fips, own.year, own.rate
