"""Rerunnable end-to-end batch jobs that read directories or tables and write lake zones and reports."""
