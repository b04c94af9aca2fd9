SELECT * FROM raw_employment
