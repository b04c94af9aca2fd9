SELECT * FROM {{enrich_employment}} WHERE state IN ('CA', 'LA', 'TX') AND year IN (2005, 2009, 2020, 2021)
