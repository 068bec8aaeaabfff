"""A running word total over text files arriving in a folder."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from batchyard.functions.text import token_count
from batchyard.streaming.tables import commit_batch, read_table


def run_word_total(spark: SparkSession, lines_dir: str, target: str, checkpoint: str,
                   max_files_per_trigger: int = 1) -> None:
    """Add every new file's words to the total and publish it after each batch.

    The total is a streaming aggregate whose state lives in the checkpoint,
    so a restart neither loses nor repeats a file.
    """
    totals = (spark.readStream.option("recursiveFileLookup", "true")
              .option("maxFilesPerTrigger", max_files_per_trigger)
              .text(lines_dir)
              .agg(F.coalesce(F.sum(token_count("value")), F.lit(0)).cast("long").alias("n_words")))

    def publish(batch: DataFrame, epoch_id: int) -> None:
        commit_batch(spark, target, epoch_id, lambda current: batch)

    query = (totals.writeStream.outputMode("complete").foreachBatch(publish)
             .option("checkpointLocation", checkpoint)
             .trigger(availableNow=True).start())
    query.awaitTermination()


def word_total(spark: SparkSession, target: str) -> DataFrame:
    table = read_table(spark, target)
    if table is None:
        return spark.createDataFrame([(0,)], "n_words bigint")
    return table
