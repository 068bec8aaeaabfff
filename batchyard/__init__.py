"""batchyard: batch table jobs on Spark's DataFrame and SQL APIs.

The library reads CSV files, JDBC tables, text lines, file listings and Spark
event logs; cleans and reshapes them; applies inserts, updates, deletes and
change feeds; counts words; and writes results to any Hadoop-compatible
filesystem.  Every job is a plain function over DataFrames, so it composes with
``DataFrame.transform`` and ``spark.sql`` and lets Catalyst plan the work.

Subpackages:

* ``sources``   -- readers: Parquet tables, CSV, JDBC, SQL views, literal rows,
  file listings and event-log folders.
* ``functions`` -- column expressions: tokenizing, path decoding, number
  parsing, event-log parsing.
* ``operators`` -- table operators: projections, filters, CRUD steps, joins,
  aggregates, inspection, sinks, commit markers, a skew-safe next-row
  operator and partition helpers.
* ``plans``     -- the batch jobs built from the above.
* ``streaming`` -- Structured Streaming versions of the jobs that keep a table
  current.
"""

__version__ = "0.1.0"
