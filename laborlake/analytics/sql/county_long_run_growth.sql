SELECT fips, min(year) AS first_year, max(year) AS last_year,
       arg_min(employed, year) AS first_employed, arg_max(employed, year) AS last_employed,
       pow(last_employed / first_employed, 1 / (last_year::BIGINT - first_year)) AS yearly_growth_factor,
       first(year ORDER BY employed DESC, year) AS peak_year, max(employed) AS peak_employed
FROM {{county_employed}}
GROUP BY fips
HAVING count(*) >= 2
