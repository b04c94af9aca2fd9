SELECT laus_code, state_fips, county_fips, fips, broken_rule, count(*) AS row_count
FROM (
    SELECT *, unnest(['state_shape', 'county_shape', 'fips_mismatch', 'series_mismatch']) AS broken_rule,
           unnest([
               regexp_full_match(state_fips, '[0-9][0-9]'),
               regexp_full_match(county_fips, '[0-9][0-9][0-9]+'),
               fips = state_fips || county_fips,
               length(laus_code) = 15 AND starts_with(laus_code, 'CN' || fips)
                   AND regexp_full_match(substr(laus_code, length(fips) + 3), '0*')
           ]) AS holds
    FROM raw_employment
)
WHERE holds IS NOT TRUE
GROUP BY ALL
