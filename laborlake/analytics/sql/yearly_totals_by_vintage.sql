WITH offers AS (
    SELECT *, unnest(generate_series(DATE '2022-04-01', DATE '2024-01-01', INTERVAL 3 MONTH))::DATE AS as_of
    FROM (
        SELECT fips, year, labor_force, unemployed, withdrawn, released_at, received_at, revision_id
        FROM employment_revisions
        WHERE fips IS NOT NULL AND year IS NOT NULL
        UNION ALL BY NAME
        SELECT *, false AS withdrawn FROM {{published_figures}}
    )
), in_force AS (
    SELECT *
    FROM offers
    WHERE received_at IS NULL OR epoch_us(received_at) < epoch_us(as_of::TIMESTAMP)
    QUALIFY row_number() OVER (PARTITION BY as_of, fips, year ORDER BY released_at DESC NULLS LAST, revision_id DESC) = 1
)
SELECT as_of, year, count(*) AS counties, sum(labor_force)::BIGINT AS labor_force, sum(unemployed)::BIGINT AS unemployed,
       100 * sum(unemployed) / sum(labor_force) AS rate
FROM in_force
WHERE NOT withdrawn AND labor_force > 0 AND unemployed >= 0
GROUP BY as_of, year
