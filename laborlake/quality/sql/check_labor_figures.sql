SELECT *
FROM (
    SELECT fips, year, labor_force, employed, unemployed, unemployment_rate,
           unnest([
               CASE WHEN labor_force < 0 OR employed < 0 OR unemployed < 0 THEN 'negative_count' END,
               CASE WHEN employed::HUGEINT + unemployed <> labor_force THEN 'sum_mismatch' END,
               CASE WHEN isnan(unemployment_rate) OR unemployment_rate < 0 OR unemployment_rate > 100 THEN 'rate_range' END,
               CASE WHEN unemployment_rate BETWEEN 0 AND 100 AND labor_force > 0
                         AND abs(unemployment_rate - 100 * unemployed::DOUBLE / labor_force) > 0.051 THEN 'rate_mismatch' END
           ]) AS broken_rule
    FROM raw_employment
)
WHERE broken_rule IS NOT NULL
