WITH legacy AS (
    SELECT * REPLACE (
               CASE WHEN year = trunc(year) THEN TRY_CAST(year AS INTEGER) END AS year,
               CASE WHEN labor_force = trunc(labor_force) THEN TRY_CAST(labor_force AS BIGINT) END AS labor_force,
               CASE WHEN employed = trunc(employed) THEN TRY_CAST(employed AS BIGINT) END AS employed,
               CASE WHEN unemployed = trunc(unemployed) THEN TRY_CAST(unemployed AS BIGINT) END AS unemployed,
               CASE WHEN NOT isnan(unemployment_rate) THEN unemployment_rate END AS unemployment_rate
           ),
           len(list_filter([year, labor_force, employed, unemployed], lambda v: NOT isnan(v))) AS given
    FROM legacy_employment
)
SELECT *, 'raw' AS origin, false AS value_lost FROM raw_employment
UNION ALL
SELECT * EXCLUDE (given), 'legacy', list_count([year, labor_force, employed, unemployed]) < given FROM legacy
