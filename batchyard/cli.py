"""Run one job from the command line, for ``spark-submit`` or a scheduler.

    zip -r batchyard.zip batchyard
    spark-submit --py-files batchyard.zip --conf spark.checkpoint.dir=hdfs:///tmp/ckpt \\
        batchyard/cli.py eventlog_job_summary --input hdfs:///raw --output hdfs:///reports/jobs

``--input`` is the folder holding the input tables as ``<name>.parquet``.
Jobs that produce a table write it to ``--output`` (Parquet, replacing what was
there; a target holding the input is refused).  Jobs that maintain their own
target (daily refresh, incremental export, merges, ingestion) use
``--output`` as that target.  ``--as-of`` sets the daily refresh's run time.
File jobs (``clean_indicators``, ``crud_people``, ``word_count``,
``export_table`` and others) read a CSV file, a folder or a JDBC table named by
``--input``; ``import_event_logs`` and ``list_files`` turn a real folder into the table that the
event-log and landing-folder jobs read; the database password is read from the environment variable
named by ``--password-env``, never from the command line.
"""

from __future__ import annotations

import argparse
import os
import sys

from batchyard.operators import aggregates
from batchyard.operators.sinks import check_target
from batchyard.plans import eventlog, eventlog_runs, failure_model, files, indicators, people, products, text
from batchyard.session import build_session
from batchyard.sources.files import list_files, read_event_log_lines
from batchyard.sources.jdbc import connection_properties

# Jobs whose result is a table the command writes to --output.
TABLE_JOBS = {
    "total_word_count": text.total_word_count,
    "line_tokens": text.line_tokens,
    "token_rows": text.token_rows,
    "word_frequencies": text.word_frequencies,
    "top_words": text.top_words,
    "words_per_file": text.words_per_file,
    "approx_distinct_words": text.approx_distinct_words,
    "approx_top_words": text.approx_top_words,
    "indicator_units_rows": indicators.indicator_units_rows,
    "row_count": indicators.row_count,
    "column_count": indicators.column_count,
    "describe_schema": indicators.describe_schema,
    "indicator_file_profile": indicators.indicator_file_profile,
    "unemployment_yearly_change": indicators.unemployment_yearly_change,
    "people_over_age": people.people_over_age,
    "people_change_history": people.people_change_history,
    "people_without_edits": people.people_without_edits,
    "people_shared_emails": people.people_shared_emails,
    "people_duplicate_groups": people.people_duplicate_groups,
    "append_people_inserts": people.append_people_inserts,
    "product_sku_conflicts": products.product_sku_conflicts,
    "file_manifest": files.file_manifest,
    "latest_file_versions": files.latest_file_versions,
    "folder_size_rollup": files.folder_size_rollup,
    "landing_batch_status": files.landing_batch_status,
    "landing_total_bytes": files.landing_total_bytes,
    "eventlog_job_summary": eventlog.eventlog_job_summary,
    "eventlog_stage_metrics": eventlog.eventlog_stage_metrics,
    "eventlog_app_summary": eventlog.eventlog_app_summary,
    "eventlog_task_failures_by_host": eventlog.eventlog_task_failures_by_host,
    "eventlog_stragglers": eventlog.eventlog_stragglers,
    "eventlog_executor_usage": eventlog.eventlog_executor_usage,
    "eventlog_job_shuffle_bytes": eventlog.eventlog_job_shuffle_bytes,
    "eventlog_stage_retries": eventlog.eventlog_stage_retries,
    "eventlog_daily_job_counts": eventlog.eventlog_daily_job_counts,
    "eventlog_stage_runtime_quantiles": eventlog.eventlog_stage_runtime_quantiles,
    "eventlog_stage_critical_path": eventlog.eventlog_stage_critical_path,
    "eventlog_stage_skew": eventlog.eventlog_stage_skew,
    "eventlog_task_runtime_model": eventlog.eventlog_task_runtime_model,
    "eventlog_job_failure_model": failure_model.eventlog_job_failure_model,
    "eventlog_unfinished_apps": eventlog.eventlog_unfinished_apps,
    "eventlog_sql_durations": eventlog.eventlog_sql_durations,
    "eventlog_app_config": eventlog.eventlog_app_config,
    "eventlog_hourly_load": eventlog_runs.eventlog_hourly_load,
    "eventlog_slower_runs": eventlog_runs.eventlog_slower_runs,
    "eventlog_missed_days": eventlog_runs.eventlog_missed_days,
}

# Jobs that write and maintain their own target folder.
TARGET_JOBS = {
    "validate_indicators": indicators.validate_indicators,
    "upsert_people_edits": people.upsert_people_edits,
    "incremental_product_export": products.incremental_product_export,
    "export_products_by_category": products.export_products_by_category,
    "eventlog_parse": eventlog.eventlog_parse,
    "eventlog_incremental_ingest": eventlog.eventlog_incremental_ingest,
}


# Jobs over files or a database rather than Parquet tables: --input is a CSV
# file or folder, a text folder, or (for export_table) the JDBC table name.
FILE_JOBS = ["clean_indicators", "clean_indicators_folder", "crud_people", "word_count", "export_table",
             "import_event_logs", "list_files"]

# Tables made from a folder: the other jobs read them as listener_events.parquet and
# file_listing.parquet.
FOLDER_TABLES = {"import_event_logs": read_event_log_lines, "list_files": list_files}


def run_file_job(spark, job: str, source: str, output: str, url: str | None = None,
                 user: str | None = None, password_env: str | None = None,
                 driver: str | None = None, partition_column: str | None = None,
                 num_partitions: int | None = None, columns: list[str] | None = None,
                 marker: str = indicators.UNITS_MARKER) -> None:
    """Run a job that reads files or a database table."""
    renames = dict(column.rsplit("=", 1) for column in columns or [])
    if job == "clean_indicators":
        indicators.clean_indicators_file(spark, source, output, read_options={}, write_options={},
                                         columns=renames or indicators.TABLE_COLUMNS, marker=marker)
    elif job == "clean_indicators_folder":
        indicators.clean_indicators_folder(spark, source, output, renames or indicators.PUBLISHED_COLUMNS, marker=marker)
    elif job in FOLDER_TABLES:
        FOLDER_TABLES[job](spark, source).write.mode("overwrite").parquet(output)
    elif job == "crud_people":
        people.crud_people_csv(spark, source, output, read_options={}, write_options={})
    elif job == "word_count":
        lines = spark.read.text(source).withColumnRenamed("value", "line")
        result = aggregates.total_word_count(lines)
        check_target(result, output)
        result.write.mode("overwrite").parquet(output)
    elif job == "export_table":
        if not url:
            raise SystemExit("export_table needs --url")
        password = os.environ.get(password_env) if password_env else None
        products.export_table_csv(spark, url, source, output,
                                  properties=connection_properties(user, password, driver),
                                  partition_column=partition_column,
                                  num_partitions=num_partitions)
    else:
        raise SystemExit(f"unknown job {job!r}")


def run(spark, job: str, base_dir: str, output: str, as_of: str | None = None) -> None:
    if job == "daily_refresh_products":
        products.daily_refresh_products(spark, base_dir, output, as_of=as_of)
    elif job in TARGET_JOBS:
        TARGET_JOBS[job](spark, base_dir, output)
    elif job in TABLE_JOBS:
        result = TABLE_JOBS[job](spark, base_dir)
        check_target(result, output)
        result.write.mode("overwrite").parquet(output)
    else:
        raise SystemExit(f"unknown job {job!r}")


def main(argv: list[str] | None = None) -> None:
    jobs = sorted([*TABLE_JOBS, *TARGET_JOBS, "daily_refresh_products", *FILE_JOBS])
    parser = argparse.ArgumentParser(prog="batchyard", description=__doc__.splitlines()[0])
    parser.add_argument("job", choices=jobs)
    parser.add_argument("--input", required=True,
                        help="folder with <table>.parquet inputs; for file jobs the CSV or text "
                             "path, for export_table the database table")
    parser.add_argument("--output", required=True, help="target folder")
    parser.add_argument("--as-of", default=None, help="run time of the daily refresh")
    parser.add_argument("--url", default=None, help="JDBC URL for export_table")
    parser.add_argument("--user", default=None, help="database user for export_table")
    parser.add_argument("--password-env", default=None,
                        help="name of the environment variable holding the database password")
    parser.add_argument("--driver", default=None, help="JDBC driver class for export_table")
    parser.add_argument("--partition-column", default=None, help="integral column for parallel reads")
    parser.add_argument("--num-partitions", type=int, default=None, help="parallel JDBC reads")
    parser.add_argument("--column", action="append", metavar="HEADER=NAME",
                        help="column to keep when cleaning indicators, and its new name; repeat for each, the "
                             "one with the year first")
    parser.add_argument("--marker", default=indicators.UNITS_MARKER, help="text in the first column of rows to drop")
    args = parser.parse_args(argv)
    spark = build_session(f"batchyard-{args.job}")
    try:
        if args.job in FILE_JOBS:
            run_file_job(spark, args.job, args.input, args.output, args.url, args.user,
                         args.password_env, args.driver, args.partition_column,
                         args.num_partitions, args.column, args.marker)
        else:
            run(spark, args.job, args.input, args.output, args.as_of)
    finally:
        spark.stop()


if __name__ == "__main__":
    main(sys.argv[1:])
