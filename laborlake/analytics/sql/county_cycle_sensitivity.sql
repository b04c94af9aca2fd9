SELECT fips, count(*)::INTEGER AS year_count, regr_slope(county_rate, national_rate) AS slope,
       corr(county_rate, national_rate) AS correlation
FROM {{county_against_state_and_nation}}
GROUP BY fips
HAVING count(*) >= 10 AND count(DISTINCT county_rate) > 1 AND count(DISTINCT national_rate) > 1
