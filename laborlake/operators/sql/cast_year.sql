SELECT laus_code, fips, county_state, CASE WHEN year = trunc(year) THEN TRY_CAST(year AS INTEGER) END AS year
FROM legacy_employment
