"""Running totals and order statistics that scale past one task.

A window ordered over a whole table (or over one huge group) runs in a single
task.  Instead, rows are cut into value slices at approximate quantiles of the
order column: each slice is summed with its own window, then a small table of
per-slice totals supplies each slice's offset.  The result is exact; the
quantiles only balance the work.

The cut points are collected to the driver (at most ``groups x slices``
numbers), so both passes see the same slicing even if a stage is recomputed.
Callers keep the number of groups bounded (features, classes), never keyed by
an id.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

SLICES = 64
_ACCURACY = 10000


def _slice_bounds(df: DataFrame, order_col: str, group_cols: list[str], slices: int) -> list[tuple]:
    probs = [i / slices for i in range(1, slices)]
    agg = F.percentile_approx(F.col(order_col).cast("double"), probs, _ACCURACY).alias("_bounds")
    rows = (df.groupBy(*group_cols).agg(agg) if group_cols else df.agg(agg)).collect()
    out = []
    for r in rows:
        bounds = sorted(set(b for b in (r["_bounds"] or []) if b is not None))
        out.append(tuple(r[g] for g in group_cols) + (bounds,))
    return out


def _with_slice(df: DataFrame, order_col: str, group_cols: list[str], bounds: list[tuple],
                ascending: bool) -> DataFrame:
    x = F.col(order_col).cast("double")
    spark = df.sparkSession
    if not group_cols:
        arr = bounds[0][-1] if bounds else []
        lits = F.array(*[F.lit(float(b)) for b in arr]) if arr else F.array().cast("array<double>")
        return df.withColumn("_slice", _slice_of(x, lits, ascending))
    schema = ", ".join(f"`{g}` {df.schema[g].dataType.simpleString()}" for g in group_cols) + ", _bounds array<double>"
    table = spark.createDataFrame([tuple(b[:-1]) + ([float(v) for v in b[-1]],) for b in bounds], schema)
    table = table.select(*[F.col(g).alias(f"_g_{g}") for g in group_cols], "_bounds")
    cond = [df[g].eqNullSafe(table[f"_g_{g}"]) for g in group_cols]
    joined = df.join(F.broadcast(table), on=cond, how="left").select(*[df[c] for c in df.columns], "_bounds")
    return joined.withColumn("_slice", _slice_of(x, F.coalesce(F.col("_bounds"), F.array().cast("array<double>")),
                                                 ascending)).drop("_bounds")


def _slice_of(x: Column, bounds: Column, ascending: bool) -> Column:
    if ascending:
        return F.size(F.filter(bounds, lambda b: b < x))
    return F.size(F.filter(bounds, lambda b: b > x))


def running_totals(df: DataFrame, order_col: str, sums: list[str], group_cols=(), tie_cols=(),
                   ascending: bool = True, slices: int = SLICES, prefix: str = "cum_") -> DataFrame:
    """Add ``cum_<c>`` = running sum of ``c`` over rows ordered by the order column.

    Rows are ordered by ``order_col`` (ascending or descending), then by
    ``tie_cols`` ascending, within each combination of ``group_cols``; each row's
    total includes itself and every earlier row.  ``order_col`` must not be NULL.
    """
    group_cols = list(group_cols)
    bounds = _slice_bounds(df, order_col, group_cols, slices)
    sliced = _with_slice(df, order_col, group_cols, bounds, ascending)
    first = F.col(order_col).asc() if ascending else F.col(order_col).desc()
    order = [first] + [F.col(t).asc() for t in tie_cols]
    w_local = (Window.partitionBy(*group_cols, "_slice").orderBy(*order)
               .rowsBetween(Window.unboundedPreceding, Window.currentRow))
    local = sliced.select("*", *[F.sum(c).over(w_local).alias(f"_local_{c}") for c in sums])
    totals = sliced.groupBy(*group_cols, "_slice").agg(*[F.sum(c).alias(f"_tot_{c}") for c in sums])
    w_prev = Window.partitionBy(*group_cols).orderBy("_slice").rowsBetween(Window.unboundedPreceding, -1)
    offsets = totals.select(*group_cols, "_slice",
                            *[F.coalesce(F.sum(f"_tot_{c}").over(w_prev), F.lit(0)).alias(f"_off_{c}")
                              for c in sums])
    # offsets has at most groups x slices rows; NULL group keys match null-safely
    off = offsets.select(*[F.col(g).alias(f"_g_{g}") for g in group_cols], F.col("_slice").alias("_s"),
                         *[F.col(f"_off_{c}") for c in sums])
    cond = [local["_slice"] == off["_s"]] + [local[g].eqNullSafe(off[f"_g_{g}"]) for g in group_cols]
    out = local.join(F.broadcast(off), on=cond, how="inner")
    return out.select(*[local[c] for c in df.columns],
                      *[(F.col(f"_off_{c}") + F.col(f"_local_{c}")).alias(f"{prefix}{c}") for c in sums])


def value_counts_with_rank(df: DataFrame, group_col: str, value_col: str) -> DataFrame:
    """Distinct non-null values per group with ``cnt``, ``below`` (values strictly
    smaller in the group) and ``n`` (non-null values in the group)."""
    counts = (df.where(F.col(value_col).isNotNull())
              .groupBy(group_col, value_col).agg(F.count(F.lit(1)).alias("cnt")))
    ranked = running_totals(counts, value_col, ["cnt"], group_cols=[group_col], prefix="cum_")
    n = counts.groupBy(group_col).agg(F.sum("cnt").alias("n"))
    return (ranked.join(F.broadcast(n), on=group_col, how="inner")
            .select(group_col, value_col, "cnt", (F.col("cum_cnt") - F.col("cnt")).alias("below"), "n"))


def order_statistics(ranked: DataFrame, group_col: str, value_col: str, positions: dict[str, Column]) -> DataFrame:
    """Pick exact order statistics from :func:`value_counts_with_rank` output.

    ``positions`` maps an output name to a 0-based position expression in terms
    of ``n``; the statistic is the value whose rows cover that position.
    """
    aggs = []
    for name, pos in positions.items():
        covers = (F.col("below") <= pos) & (pos < F.col("below") + F.col("cnt"))
        aggs.append(F.max(F.when(covers, F.col(value_col))).alias(name))
    return ranked.groupBy(group_col).agg(F.first("n").alias("n"), *aggs)
