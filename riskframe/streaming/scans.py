"""Watch a drop folder and load new files as they arrive.

Both loaders keep their progress in a checkpoint folder, so a stopped query
restarts where it left off: the file source remembers which files it has
read, and each micro-batch is committed once.

* :func:`start_append` writes new lines to the load_date-partitioned table
  through Spark's file sink, whose commit log makes the append exactly once.
* :func:`start_upsert` merges each micro-batch into the upsert table
  (``foreachBatch``); replaying a batch after a failure rewrites the same rows,
  so the merge is idempotent.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.sources import dropfiles


def read_drop_stream(spark: SparkSession, folder: str, suffix: str = ".csv", files_per_trigger: int = 100) -> DataFrame:
    raw = (spark.readStream.schema(dropfiles.READ_SCHEMA).option("header", True)
           .option("escape", '"').option("encoding", "UTF-8").option("mode", "PERMISSIVE")
           .option("columnNameOfCorruptRecord", dropfiles.CORRUPT).option("pathGlobFilter", f"*{suffix}")
           .option("maxFilesPerTrigger", files_per_trigger).csv(folder))
    return raw.select(*dropfiles.SCAN_FIELDS, "extra", dropfiles.CORRUPT,
                      F.col("_metadata.file_name").alias("file_name"),
                      F.col("_metadata.file_block_start").alias("block_start"))


def start_append(spark: SparkSession, folder: str, table_path: str, checkpoint: str, available_now: bool = True,
                 every: str = "30 seconds"):
    """Start the appending stream; with ``available_now`` it stops after the files present,
    else it looks for new ones ``every`` so often."""
    lines = read_drop_stream(spark, folder)
    rows = lines.select("order_id", dropfiles.parse_time("time").alias("time"), "info", "stationName", "type",
                        "file_name", dropfiles.load_date_of(F.col("file_name")).alias("load_date"))
    writer = (rows.writeStream.format("parquet").outputMode("append").partitionBy("load_date")
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start(table_path)


def start_upsert(spark: SparkSession, folder: str, table_path: str, checkpoint: str, available_now: bool = True,
                 every: str = "30 seconds"):
    """Start the upserting stream; each micro-batch is merged into the table."""
    lines = read_drop_stream(spark, folder)

    def merge(batch: DataFrame, batch_id: int) -> None:
        annotated = batch.select(
            *dropfiles.SCAN_FIELDS, "extra", dropfiles.CORRUPT, "file_name", "block_start",
            F.monotonically_increasing_id().alias("line_seq"),
            dropfiles.load_date_of(F.col("file_name")).alias("load_date"))
        dropfiles.upsert_lines(batch.sparkSession, annotated, table_path)

    writer = lines.writeStream.foreachBatch(merge).option("checkpointLocation", checkpoint)
    writer = writer.trigger(availableNow=True) if available_now else writer.trigger(processingTime=every)
    return writer.start()
