SELECT *, NULL::BIGINT AS revision_id FROM raw_employment ANTI JOIN employment_revisions USING (fips, year)
UNION ALL
SELECT laus_code, state_fips, county_fips, county_state, year, labor_force, employed, unemployed,
       unemployment_rate, fips, revision_id
FROM {{latest_revisions}}
WHERE NOT withdrawn
