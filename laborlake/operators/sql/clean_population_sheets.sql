SELECT source_file, row_no,
       regexp_replace(label, '(?s)^(.*), .*$', '\1') AS county,
       CASE WHEN contains(label, ', ') THEN string_split(label, ', ')[-1] END AS state_full,
       TRY_CAST(regexp_extract(replace(base_2020, ',', ''), '^[0-9]{1,18}$') AS BIGINT) AS base_2020,
       TRY_CAST(regexp_extract(replace(estimate_2020, ',', ''), '^[0-9]{1,18}$') AS BIGINT) AS estimate_2020,
       TRY_CAST(regexp_extract(replace(estimate_2021, ',', ''), '^[0-9]{1,18}$') AS BIGINT) AS estimate_2021
FROM (SELECT *, regexp_replace(area, '^\.', '') AS label FROM {{population_area_rows}})
