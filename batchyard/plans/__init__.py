"""Batch jobs: each query function takes (spark, base_dir, ...) and returns a
DataFrame; the DataFrame-level building blocks beside them take and return
DataFrames so they can be reused on any input."""
