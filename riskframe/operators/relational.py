"""Joins, latest-row picks and ordered differences over keyed history tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import shared_dir


def semi_join(df: DataFrame, ids: DataFrame, key: str) -> DataFrame:
    """Rows of ``df`` whose key occurs in ``ids`` (no duplication, no extra columns)."""
    return df.join(ids.select(key), on=key, how="left_semi")


def attach_features(base: DataFrame, block: DataFrame, key: str) -> DataFrame:
    """Left join of a one-row-per-key feature block; unmatched rows get NULLs."""
    return base.join(block, on=key, how="left")


def rows_at_global_max(df: DataFrame, col: str) -> DataFrame:
    """Rows whose ``col`` equals the maximum over the whole table (a scalar subquery)."""
    top = df.agg(F.max(col)).scalar()
    return df.where(F.col(col) == top)


def lag_diff(df: DataFrame, key: str, order_cols: list[str], value: str, out: str,
             partitions: int | None = None) -> DataFrame:
    """``value`` minus the previous row's ``value`` within ``key``, ordered by ``order_cols``.

    NULL on a key's first row or when either value is NULL.
    """
    paired = previous_value(df, key, order_cols, value, "_before", partitions)
    return paired.select(*df.columns, (F.col(value) - F.col("_before")).alias(out))


def previous_value(df: DataFrame, key: str, order_cols: list[str], value: str, out: str,
                   partitions: int | None = None) -> DataFrame:
    """Adds the previous row's ``value`` within ``key``, ordered by ``order_cols``.

    NULL on a key's first row.  Skew-safe: rows are
    range-partitioned on (key, order columns), so one hot key is split over
    several balanced partitions; each range partition is then windowed on its
    own, and a partition's first row takes the previous partition's last row
    from a boundary table with one row per partition.
    """
    spark = df.sparkSession
    n = partitions or int(spark.conf.get("spark.sql.shuffle.partitions"))
    order = [F.col(key).asc()] + [F.col(c).asc() for c in order_cols]
    # both uses below need the same partitions; sorting again could cut them elsewhere
    shared_dir(spark)
    ranged = df.repartitionByRange(n, *order).select("*", F.spark_partition_id().alias("_part")).checkpoint()
    w = Window.partitionBy("_part").orderBy(*order)
    local = ranged.select("*", F.row_number().over(w).alias("_rn"), F.lag(key).over(w).alias("_prev_key"),
                          F.lag(value).over(w).alias("_prev_value"))
    sort_key = F.struct(*[F.col(c) for c in [key, *order_cols]])
    ends = ranged.groupBy("_part").agg(F.max_by(F.struct(F.col(key).alias("k"), F.col(value).alias("v")),
                                                sort_key).alias("_last"))
    w_parts = Window.orderBy("_part")
    # one row per range partition: bounded by the partition count, so the window and the broadcast stay small
    boundary = ends.select("_part", F.lag("_last").over(w_parts).alias("_before"))
    joined = local.join(F.broadcast(boundary), "_part", "left")
    prev = (F.when(F.col("_rn") > 1, F.when(F.col("_prev_key") == F.col(key), F.col("_prev_value")))
            .otherwise(F.when(F.col("_before.k") == F.col(key), F.col("_before.v"))))
    return joined.select(*df.columns, prev.alias(out))


def prefix_columns(df: DataFrame, prefix: str, keep=()) -> DataFrame:
    """Prefix every column name except the ``keep`` (key) columns."""
    return df.select(*[F.col(c) if c in keep else F.col(c).alias(prefix + c) for c in df.columns])


def attach_group_count(df: DataFrame, key: str, col: str, out: str) -> DataFrame:
    """Add the group's count of non-null ``col`` values to every row, as a new column.

    A grouped count joined back on the key (partial aggregation before the
    shuffle) rather than a window, so a large group is never sorted in one task.
    """
    counts = df.groupBy(key).agg(F.count(col).alias(out))
    return df.join(counts, key, "left")


def last_non_null(df: DataFrame, key: str, col: str, order_by: list[str], tie_breakers=()) -> DataFrame:
    """Per key, the latest non-null ``col``: greatest order value, a NULL order value
    counting as the latest, then greatest tie-breakers."""
    parts = []
    for o in order_by:
        parts += [F.col(o).isNull(), F.coalesce(F.col(o), F.lit(0))]
    order = F.when(F.col(col).isNotNull(), F.struct(*parts, *[F.col(t) for t in tie_breakers]))
    return df.groupBy(key).agg(F.max_by(col, order).alias(col))


def trailing_aggregate(df: DataFrame, key: str, time_col: str, period: int, values: list[str],
                       inclusive: bool = True) -> DataFrame:
    """Per key, sums over rows with ``time >= -period`` (``>`` when not inclusive), NULLs as 0.

    Keys with no row in the window get NULL sums; ``rows`` counts window rows.
    """
    t = F.col(time_col)
    w = t >= F.lit(-period) if inclusive else t > F.lit(-period)
    return df.groupBy(key).agg(F.sum(F.when(w, F.lit(1))).alias("rows"),
                               *[F.sum(F.when(w, F.coalesce(F.col(v), F.lit(0)))).alias(f"{v}_sum") for v in values])
