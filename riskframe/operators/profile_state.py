"""Column profiles that grow with their tables: counts, moments and sketches that merge.

A state holds one row per column.  New rows become a state of their own in one wide
aggregate, and merging two states gives the state of all their rows; the rows behind
a saved state are never read again.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType

from riskframe.operators.rollups import quoted

QUANTILE_SIZE = 1000  # rank error below 0.5%
DISTINCT_BITS = 14  # standard error 0.8%


def _column_state(name: str, numeric: bool) -> Column:
    c = quoted(name)
    value = c.cast("double") if numeric else F.lit(None).cast("double")
    # hashed, because a sketch of texts leaves out the empty one
    return F.struct(
        F.lit(name).alias("column_name"), F.lit(numeric).alias("numeric"),
        F.count(F.lit(1)).alias("rows"), F.count(c).alias("present"),
        F.avg(value).alias("mean"), (F.var_pop(value) * F.count(c)).alias("squares"),
        F.min(value).alias("min"), F.max(value).alias("max"),
        F.kll_sketch_agg_double(value, QUANTILE_SIZE).alias("quantiles"),
        F.hll_sketch_agg(F.when(c.isNotNull(), F.xxhash64(c)), DISTINCT_BITS).alias("distinct"))


def profile_state(df: DataFrame, table_name: str) -> DataFrame:
    """The state of a table's rows; NaN must have been turned into NULL.  An empty table gives its columns with zero rows."""
    columns = [_column_state(f.name, isinstance(f.dataType, NumericType)).alias(f"c{i}") for i, f in enumerate(df.schema.fields)]
    wide = df.agg(*columns)
    return wide.select(F.explode(F.array(*wide.columns)).alias("s")).select(F.lit(table_name).alias("table_name"), "s.*")


def merge_states(*states: DataFrame) -> DataFrame:
    """One state for the rows of all given ones, in any order."""
    rows = states[0]
    for state in states[1:]:
        rows = rows.unionByName(state)
    merged = rows.groupBy("table_name", "column_name").agg(
        F.bool_or("numeric").alias("numeric"), F.sum("rows").alias("rows"), F.sum("present").alias("present"),
        # one entry for each state, not for each row
        F.collect_list(F.when(F.col("mean").isNotNull(), F.struct("present", "mean", "squares"))).alias("parts"),
        F.min("min").alias("min"), F.max("max").alias("max"),
        F.kll_merge_agg_double("quantiles", QUANTILE_SIZE).alias("quantiles"), F.hll_union_agg("distinct").alias("distinct"))
    total = F.aggregate("parts", F.lit(0.0), lambda sum_, p: sum_ + p["present"] * p["mean"])
    merged = merged.withColumn("mean", F.when(F.size("parts") > 0, F.try_divide(total, F.col("present"))))
    # squared distances from the new mean: those within each part, and those between the means
    squares = F.aggregate("parts", F.lit(0.0), lambda sum_, p: sum_ + p["squares"] + p["present"] * F.pow(p["mean"] - F.col("mean"), F.lit(2.0)))
    return merged.withColumn("squares", F.when(F.size("parts") > 0, squares)).select(states[0].columns)


def profile_report(state: DataFrame) -> DataFrame:
    """Readable profile of a state.  Statistics are NULL for text columns and columns without values."""
    known = F.col("numeric") & (F.col("present") > 0)
    return state.select(
        "table_name", "column_name", "rows", (F.col("rows") - F.col("present")).alias("missing"), "mean",
        F.when(F.col("present") > 1, F.sqrt(F.try_divide(F.col("squares"), F.col("present") - 1))).alias("std"), "min", "max",
        F.when(known, F.kll_sketch_get_quantile_double("quantiles", F.lit(0.5))).alias("approx_median"),
        F.hll_sketch_estimate("distinct").alias("approx_distinct"))
