"""Readers: Parquet tables, CSV files, JDBC tables, SQL views, literal rows,
file listings and event-log folders."""
