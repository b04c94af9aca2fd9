SELECT left(fips, 2) AS state_fips, year, side,
       (row_number() OVER (PARTITION BY left(fips, 2), year, side ORDER BY if(side = 'highest', -rate, rate), fips))::INTEGER AS place,
       fips, rate
FROM (SELECT *, unnest(['highest', 'lowest']) AS side FROM {{county_rates}})
QUALIFY place <= 5
