SELECT fips, min(year) AS first_year, max(year) AS last_year, count(*)::INTEGER AS year_count,
       max(rate) AS peak_rate, first(year ORDER BY rate DESC, year) AS peak_year
FROM (SELECT *, year - row_number() OVER (PARTITION BY fips ORDER BY year) AS spell FROM {{county_rates}} WHERE rate >= 8)
GROUP BY fips, spell
HAVING count(*) >= 3
