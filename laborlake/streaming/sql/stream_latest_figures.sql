SELECT fips, year, revision_id, released_at, county_state, labor_force, employed, unemployed, unemployment_rate
FROM {{latest_revisions}}
WHERE NOT withdrawn
