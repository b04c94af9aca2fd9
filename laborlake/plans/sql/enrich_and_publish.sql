SELECT * FROM {{enrich_employment}}
