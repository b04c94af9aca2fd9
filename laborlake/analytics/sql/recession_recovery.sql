WITH years AS {{county_employed}}, slumps AS (
    SELECT fips, base.employed AS base_employed, first(slump.year ORDER BY slump.employed, slump.year) AS trough_year,
           min(slump.employed) AS trough_employed, greatest(base.employed - min(slump.employed), 0) AS jobs_lost
    FROM years base JOIN years slump USING (fips)
    WHERE base.year = 2007 AND slump.year BETWEEN 2008 AND 2012
    GROUP BY fips, base.employed
), recoveries AS (
    SELECT *, (SELECT min(year) FROM years
               WHERE years.fips = slumps.fips AND jobs_lost > 0 AND year > trough_year AND employed >= base_employed) AS recovery_year
    FROM slumps
)
SELECT *, CASE WHEN jobs_lost = 0 THEN 'no_loss' WHEN recovery_year IS NULL THEN 'not_recovered' ELSE 'recovered' END AS status
FROM recoveries
