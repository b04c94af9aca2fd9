SELECT *, state_fips || county_fips AS fips FROM {{name_columns}}
