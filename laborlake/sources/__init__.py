"""Readers for workbooks, CSV exports, Parquet files and catalog tables."""
