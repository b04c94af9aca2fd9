SELECT revision_id, fips, year, (row_number() OVER releases)::INTEGER AS version_no, released_at AS valid_from,
       lead(released_at) OVER releases AS valid_to, lead(revision_id) OVER releases IS NULL AND NOT withdrawn AS is_current,
       withdrawn, labor_force, unemployed, unemployment_rate
FROM (SELECT DISTINCT * FROM employment_revisions WHERE fips IS NOT NULL AND year IS NOT NULL)
WINDOW releases AS (PARTITION BY fips, year ORDER BY released_at, revision_id)
