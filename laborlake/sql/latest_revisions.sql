SELECT *
FROM employment_revisions
WHERE fips IS NOT NULL AND year IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY fips, year ORDER BY released_at DESC, revision_id DESC) = 1
