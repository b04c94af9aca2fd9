SELECT source_file, column_no, stated_total, TRY_CAST(coalesce(sum(head_count), 0) AS BIGINT) AS summed_total,
       summed_total - stated_total AS difference, count(area) AS area_rows,
       count(area) - count(DISTINCT area) AS repeated_rows, count(area) - count(head_count) AS missing_counts
FROM (
    SELECT source_file, column_no, area,
           TRY_CAST(regexp_extract(replace(totals[column_no], ',', ''), '^[0-9]{1,18}$') AS BIGINT) AS stated_total,
           TRY_CAST(regexp_extract(replace(cells[column_no], ',', ''), '^[0-9]{1,18}$') AS BIGINT) AS head_count
    FROM {{population_columns}} LEFT JOIN (FROM {{population_area_rows}} WHERE area IS NOT NULL) USING (source_file)
)
GROUP BY source_file, column_no, stated_total
