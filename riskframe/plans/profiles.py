"""Saved column profiles of the credit tables, kept up to date batch by batch."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from riskframe.operators.profile_state import merge_states, profile_report, profile_state
from riskframe.sources.stages import save_stage


def refresh_profile(spark: SparkSession, new_rows: dict[str, DataFrame], path: str, previous: str | None = None) -> DataFrame:
    """Profile new rows by table name, add the profile saved at ``previous`` and save the result at ``path``.

    Returns the readable profile.  The previous profile stays as it is, so a failed run
    can be repeated and a batch counts once.  Tables without new rows may be left out.
    """
    states = [profile_state(rows, name) for name, rows in new_rows.items()]
    if previous is not None:
        states = [merge_states(spark.read.parquet(previous), *states)]
    save_stage(reduce(DataFrame.unionByName, states), path)
    return profile_report(spark.read.parquet(path))
