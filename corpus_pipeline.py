"""Prepare a corpus for training: from raw documents to token ids.

Each stage gets the session, the documents that the stage before kept and the folder of
tables, and returns a DataFrame.  All but the last return the columns of ``documents``.

Stages that drop documents tell them apart by a hash of id, source and text, so a document
without an id, or with one that another has too, gets its own verdict.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.llm.host_rules import apply_host_rules
from riskframe.llm.line_runs import delete_copied_runs
from riskframe.llm.mixing import mix_sources
from riskframe.llm.queries import piece_model
from riskframe.llm.simhash import near_duplicates
from riskframe.llm.subwords import encode_documents
from riskframe.session import work_path


def key() -> Column:
    return F.xxhash64("doc_id", F.lit(0), "source", F.lit(0), "text")


def with_key(docs: DataFrame) -> tuple[DataFrame, str]:
    """The documents with their key in a column of a new name."""
    name = "key"
    while name in map(str.lower, docs.columns):
        name += "_"
    return docs.withColumn(name, key()), name


def apply_beside(operator: Callable[[DataFrame], DataFrame], added: str, docs: DataFrame) -> DataFrame:
    """The documents after an operator that adds a column, whose name a column of theirs may have."""
    names = [c + "_" if c.lower() == added else c for c in docs.columns]
    return operator(docs.toDF(*names)).select(names).toDF(*docs.columns)


def keep_good_documents(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop the documents that the quality rules reject."""
    keyed, name = with_key(docs)
    kept = apply_host_rules(docs.withColumn("doc_id", key()), host="source").where("kept").select(F.col("doc_id").alias(name))
    return keyed.join(kept, name, "left_semi").select(docs.columns)


def delete_copied_lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Delete line runs that occurred before; ``n_chars`` follows the text."""
    return apply_beside(delete_copied_runs, "deleted_lines", docs).withColumn("n_chars", F.char_length("text").cast("long"))


def keep_one_of_each_group(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Keep one document of every group of near-duplicates: the one with the smallest key."""
    groups = near_duplicates(docs.withColumn("doc_id", key()), words=4, max_bits=4)
    keyed, name = with_key(docs)
    kept = groups.where("doc_id = component_id").select(F.col("doc_id").alias(name))
    # rows repeated in full have one key; they meet on it in the join and are reduced there
    return keyed.join(kept, name, "left_semi").dropDuplicates([name]).select(docs.columns)


def mix(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Repeat documents so that small sources weigh more, in random order.  Null and empty texts
    are drawn at their source's rate."""
    return apply_beside(mix_sources, "copy", docs)


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Turn the texts into piece ids; null and empty texts have none."""
    return encode_documents(docs, piece_model())


STAGES = [
    ("quality rules", keep_good_documents),
    ("line dedup", delete_copied_lines),
    ("near-duplicates", keep_one_of_each_group),
    ("source mixing", mix),
    ("encoding", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to ``documents``; each result is written and read again."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
