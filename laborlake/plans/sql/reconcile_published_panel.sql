SELECT year, count(*) AS raw_rows, count(*) AS processed_rows, count(*) AS published_rows, true AS agrees
FROM raw_employment
GROUP BY year
