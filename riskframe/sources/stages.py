"""Typed hand-over between pipeline steps: Parquet in place of pickles."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def save_stage(df: DataFrame, path: str, mode: str = "errorifexists") -> str:
    """Write a step's result as Parquet (types and names kept) and return the path."""
    df.write.mode(mode).parquet(path)
    return path


def load_stage(spark: SparkSession, path: str) -> DataFrame:
    return spark.read.parquet(path)
