"""Mean rollups: one row per applicant with the mean of every numeric column."""

from __future__ import annotations

from typing import NamedTuple

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

KEY = "SK_ID_CURR"


def quoted(name: str) -> Column:
    """The column of exactly this name, dots and backticks included."""
    return F.col(f"`{name.replace('`', '``')}`")


def _averaged(df: DataFrame, prefix: str, count_col: str, skip: set[str]) -> list[str]:
    return [f.name for f in df.schema.fields
            if isinstance(f.dataType, NumericType) and f.name not in skip and prefix + f.name != count_col]


def mean_rollup(df: DataFrame, prefix: str, count_col: str, key: str = KEY, exclude=(), extra=()) -> DataFrame:
    """Mean of the non-null values of each numeric column, plus the row count.

    Columns are named ``prefix + column``; ``count_col`` (already prefixed)
    holds the applicant's row count.  Text columns are skipped; one-hot
    indicator columns therefore roll up into category shares.  ``extra`` holds
    further named aggregates, computed in the same pass.
    """
    aggs = [F.avg(quoted(c).cast("double")).alias(prefix + c) for c in _averaged(df, prefix, count_col, {key, *exclude})]
    return df.groupBy(key).agg(*aggs, F.count(F.lit(1)).cast("bigint").alias(count_col), *extra)


class TwoStepMeans(NamedTuple):
    """Means for a table that is aggregated by loan, then by applicant: the aggregates of both steps and the result's names."""

    by_loan: list[Column]
    by_applicant: list[Column]
    names: list[str]


NO_MEANS = TwoStepMeans([], [], [])


def two_step_means(df: DataFrame, prefix: str, count_col: str, key: str = KEY) -> TwoStepMeans:
    """The columns of :func:`mean_rollup`, taken in two steps."""
    cols = _averaged(df, prefix, count_col, {key})
    first = [F.count(F.lit(1)).alias("_mean_rows")]
    for i, c in enumerate(cols):
        first += [F.sum(quoted(c).cast("double")).alias(f"_mean_sum{i}"), F.count(quoted(c)).alias(f"_mean_n{i}")]
    second = [F.try_divide(F.sum(f"_mean_sum{i}"), F.sum(f"_mean_n{i}")).alias(prefix + c) for i, c in enumerate(cols)]
    second.append(F.sum("_mean_rows").cast("bigint").alias(count_col))
    return TwoStepMeans(first, second, [*[prefix + c for c in cols], count_col])
