WITH years AS (
    SELECT fips, year, max(labor_force) AS size FROM raw_employment WHERE labor_force > 0 GROUP BY fips, year
)
SELECT own.fips, own.year, own.size AS labor_force, earlier.size AS previous_labor_force, later.size AS next_labor_force,
       CASE WHEN own.size > 2 * greatest(earlier.size, later.size)::HUGEINT THEN 'up'
            WHEN 2 * own.size::HUGEINT < least(earlier.size, later.size) THEN 'down' END AS direction
FROM years own
JOIN years earlier ON earlier.fips = own.fips AND earlier.year = own.year::BIGINT - 1
JOIN years later ON later.fips = own.fips AND later.year = own.year::BIGINT + 1
WHERE direction IS NOT NULL
