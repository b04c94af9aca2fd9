SELECT DISTINCT revision_id, fips, year, published_unemployed, unemployed AS revised_unemployed,
       CASE WHEN withdrawn THEN 'withdrawn'
            WHEN published_unemployed IS NULL AND unemployed IS NOT NULL THEN 'new_figure'
            WHEN 10 * abs(unemployed::HUGEINT - published_unemployed) > published_unemployed THEN 'large_change' END AS alert
FROM employment_revisions
LEFT JOIN (
    SELECT fips, year, max(unemployed) AS published_unemployed
    FROM raw_employment
    WHERE labor_force > 0 AND unemployed >= 0
    GROUP BY fips, year
) USING (fips, year)
WHERE fips IS NOT NULL AND year IS NOT NULL AND alert IS NOT NULL
