SELECT state, year, state_full, count(*) AS row_count, sum(labor_force)::BIGINT AS labor_force,
       sum(employed)::BIGINT AS employed, sum(unemployed)::BIGINT AS unemployed,
       CASE WHEN sum(labor_force) > 0 THEN 100 * sum(unemployed) / sum(labor_force) END AS rate
FROM {{filter_panel}}
GROUP BY state, year, state_full
