SELECT source_file, width, verdict, trimmed_rows,
       count(row_no) FILTER (verdict = 'ok') AS loaded_rows, count(problem) AS quarantined_rows,
       sum(labor_force)::BIGINT AS labor_force, sum(unemployed)::BIGINT AS unemployed
FROM {{sheet_verdicts}} LEFT JOIN {{clean_employment}} USING (source_file)
GROUP BY ALL
