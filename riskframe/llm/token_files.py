"""Count the tokens of every document in flat token files that have no index.

A file is one run of fixed-width little-endian token ids in which a separator id ends every
document.  Files are cut into blocks of equal size, read by different tasks.  Each block
looks for separators in all its ids at once.  A document that crosses blocks is put together
afterwards: a prefix scan over one small row for each block gives the last separator before
it, which is where the block's first document began, and the number of documents before it.
The separators themselves are written once and never gathered by file.

Tokens after a file's last separator are a document too.  Separators in a row stand for
empty documents.  Empty files hold no documents.
"""

from __future__ import annotations

import sys
from collections.abc import Iterator

import numpy as np
import pyarrow as pa
from pyarrow import fs
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.session import ship_to_workers, work_path


def file_blocks(spark: SparkSession, folder: str, width: int, block_tokens: int) -> DataFrame:
    """``path``, ``block``, ``first`` (its first token) and ``tokens`` (in the block); reads no content."""
    files = spark.read.format("binaryFile").load(folder).select("path", (F.col("length") / width).cast("long").alias("all"))
    return (files.where("all > 0")
            .select("path", "all", F.explode(F.expr(f"sequence(0L, (all - 1) div {block_tokens})")).alias("block"))
            .withColumn("first", F.col("block") * block_tokens)
            .withColumn("tokens", F.least(F.lit(block_tokens), F.col("all") - F.col("first"))))


def find_separators(blocks: DataFrame, separator: int, width: int) -> DataFrame:
    """Add ``ends``: the places in the file of all separators of each block."""
    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            found = []
            for path, first, tokens in zip(*(batch[c].to_pylist() for c in ("path", "first", "tokens"))):
                store, at = fs.FileSystem.from_uri(path)
                with store.open_input_file(at) as file:
                    ids = np.frombuffer(file.read_at(tokens * width, first * width), f"<u{width}")
                found.append(np.flatnonzero(ids == separator) + first)
            yield pa.RecordBatch.from_arrays([*batch.columns, pa.array(found, pa.list_(pa.int64()))], [*batch.schema.names, "ends"])

    return blocks.mapInArrow(run, "path string, all long, block long, first long, tokens long, ends array<long>")


def count_document_tokens(spark: SparkSession, folder: str, separator: int, width: int = 2,
                          block_tokens: int = 1 << 22) -> DataFrame:
    """``file``, ``document`` (its number in the file, from 0), ``first_token`` and ``n_tokens``
    (without the separator) of every document in the files of ``folder``."""
    blocks = file_blocks(spark, folder, width, block_tokens)
    blocks = blocks.repartition(spark.sparkContext.defaultParallelism * 4, "path", "block")
    found_path = work_path(spark, "separators")
    find_separators(blocks, separator, width).write.parquet(found_path)
    found = spark.read.parquet(found_path)
    before = Window.partitionBy("path").orderBy("block").rowsBetween(Window.unboundedPreceding, -1)
    scanned = (found.select("path", "block", F.array_max("ends").alias("latest"), F.size("ends").alias("n"))
               .select("path", "block", (F.coalesce(F.max("latest").over(before), F.lit(-1)) + 1).alias("begun"),
                       F.coalesce(F.sum("n").over(before), F.lit(0)).alias("done")))
    stitched = found.join(scanned, ["path", "block"])
    # the file's end closes its last document, unless a separator has just done so
    last = F.col("first") + F.col("tokens") == F.col("all")
    open_end = last & (F.coalesce(F.array_max("ends"), F.col("begun") - 1) < F.col("all") - 1)
    closed = stitched.withColumn("ends", F.when(open_end, F.array_append("ends", F.col("all"))).otherwise(F.col("ends")))
    # a document begins after the separator before it, the block's first one where the stitching says
    documents = F.transform("ends", lambda end, k: F.struct(
        F.when(k == 0, F.col("begun")).otherwise(F.get("ends", k - 1) + 1).alias("first_token"), end.alias("end")))
    return (closed.select("path", "done", F.posexplode(documents).alias("k", "d"))
            .select(F.element_at(F.split("path", "/"), -1).alias("file"), (F.col("done") + F.col("k")).alias("document"),
                    "d.first_token", (F.col("d.end") - F.col("d.first_token")).alias("n_tokens")))


ship_to_workers(sys.modules[__name__])
