"""Structured Streaming jobs that keep a table current as input files arrive.

Each job reads a folder as a file stream, so Spark's checkpoint records which
files were processed.  Results go to a file sink (exactly-once through its
metadata log) or, for tables that change in place, through ``foreachBatch``
into committed folders tagged with the batch id: a change log of the keys a
batch changed (read as the newest row per key, compacted into snapshots) or,
for the one-row word total, a new version.  A batch replayed after a failure
finds its id committed and is skipped.
"""
