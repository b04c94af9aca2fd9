SELECT * FROM {{enrich_employment}} WHERE year IS NOT NULL AND state <> ''
