SELECT * EXCLUDE (state_full) FROM {{panel_rows}}
