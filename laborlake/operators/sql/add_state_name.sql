SELECT * FROM {{panel_rows}}
