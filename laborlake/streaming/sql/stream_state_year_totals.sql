SELECT left(fips, 2) AS state_fips, year, count(*) AS counties, sum(labor_force)::BIGINT AS labor_force,
       sum(unemployed)::BIGINT AS unemployed, 100 * sum(unemployed) / sum(labor_force) AS rate
FROM (
    SELECT * FROM {{published_figures}} ANTI JOIN employment_revisions USING (fips, year)
    UNION ALL
    SELECT fips, year, labor_force, unemployed FROM {{latest_revisions}} WHERE NOT withdrawn
)
WHERE labor_force > 0 AND unemployed >= 0
GROUP BY ALL
