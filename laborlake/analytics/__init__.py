"""Reports on the panel: dashboard tables, trends, rankings, revisions and population."""
