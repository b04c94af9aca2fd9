SELECT * EXCLUDE (laus_code) FROM {{project_panel}}
