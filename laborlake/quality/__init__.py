"""Data quality checks and repairs for invalid data before it is published."""
