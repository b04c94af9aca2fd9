SELECT year, count(*) AS row_count, count(DISTINCT raw_employment) AS distinct_rows, sum(labor_force)::BIGINT AS labor_force
FROM raw_employment
GROUP BY year
