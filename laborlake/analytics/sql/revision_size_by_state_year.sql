SELECT state_fips, year, count(*) AS counties, count(*) FILTER (change > 0) AS raised, count(*) FILTER (change < 0) AS lowered,
       sum(change)::BIGINT AS net_change, avg(abs(change)) AS mean_absolute_change
FROM (
    SELECT published.state_fips, year, revised.unemployed - published.unemployed AS change
    FROM {{county_counts}} published
    JOIN {{latest_revisions}} revised USING (fips, year)
    WHERE NOT revised.withdrawn AND revised.labor_force > 0 AND revised.unemployed >= 0
)
GROUP BY state_fips, year
