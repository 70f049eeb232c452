"""Entry points that run each job and report with default settings, given a session and a folder of Parquet tables.

Queries that write data use a new folder under `spark.checkpoint.dir`. Most have a DuckDB reference
query that computes the same result independently; the tests compare the two.
"""
