"""Writers for Parquet datasets, CSV exports and warehouse tables. All are safe to rerun."""
