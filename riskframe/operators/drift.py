"""How far features have shifted between two groups of rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.woe import count_by_bin, fit_bins, value_label_counts


def feature_drift(rows: DataFrame, features: list[str], is_new: str, n_bins: int = 10) -> DataFrame:
    """Missing shares, unseen values and population stability index of every feature.

    ``is_new`` names the boolean column that tells new rows from old ones.  Bins are
    fitted on the old rows.  Where every value is a bin of its own, values that no old row
    has share one further bin.  A count of 0 in one of the groups is taken as 1.
    """
    rows = rows.select(*features, F.col(is_new).cast("int").alias("_new"))
    bins, fitted, _ = fit_bins(rows.where("_new = 0"), features, "_new", n_bins, n_bins)
    if fitted is not None:
        fitted.unpersist()
    # the group takes the place of the label: good counts old rows, bad counts new ones
    counts = count_by_bin(bins, *value_label_counts(rows, features, "_new")).withColumnsRenamed({"good": "old", "bad": "new"})
    unseen = (F.col("bin_kind") == "value") & (F.col("old") == 0)
    further = counts.where(unseen).groupBy("feature").agg(F.lit("unseen").alias("bin_kind"), F.sum("old").alias("old"), F.sum("new").alias("new"))
    binned = counts.where(~unseen).select("feature", "bin_kind", "old", "new").unionByName(further)

    sizes = rows.agg(F.count_if(F.col("_new") == 0).alias("old"), F.count_if(F.col("_new") == 1).alias("new"))
    all_old, all_new = sizes.select("old").scalar(), sizes.select("new").scalar()
    p, q = (F.try_divide(F.greatest(F.col(c), F.lit(1)), n) for c, n in (("old", all_old), ("new", all_new)))
    shifts = binned.withColumn("shift", (q - p) * F.log(F.try_divide(q, p)))

    def of_kind(kind: str, count: str):
        return F.sum(F.when(F.col("bin_kind") == kind, F.col(count)).otherwise(0))

    return shifts.groupBy("feature").agg(
        F.try_divide(of_kind("null", "old"), F.any_value(all_old)).alias("old_missing"),
        F.try_divide(of_kind("null", "new"), F.any_value(all_new)).alias("new_missing"),
        of_kind("unseen", "new").alias("unseen"), F.sum("shift").alias("psi"))
