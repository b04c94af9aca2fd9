"""Incremental jobs built on Structured Streaming.

Each job monitors an input directory of Parquet files and returns its running query. By default it
processes all available data and stops; restarting with the same checkpoint resumes where it left off.
Revisions can arrive weeks late and must not be dropped, so no job uses a watermark.
"""
