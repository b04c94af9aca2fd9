WITH rates AS (
    SELECT * FROM {{county_rates}} WHERE year BETWEEN 1990 AND 2021
), grid AS (
    SELECT fips, unnest(generate_series(min(year), max(year)))::INTEGER AS year FROM rates GROUP BY fips
)
SELECT grid.fips, grid.year,
       CASE WHEN earlier.year = grid.year THEN earlier.rate
            ELSE earlier.rate + (later.rate - earlier.rate) * (grid.year - earlier.year) / (later.year - earlier.year) END AS rate,
       earlier.year <> grid.year AS interpolated
FROM grid
ASOF JOIN rates earlier ON earlier.fips = grid.fips AND grid.year >= earlier.year
ASOF JOIN rates later ON later.fips = grid.fips AND grid.year <= later.year
