"""Supervised binning, weight of evidence (WOE) and information value (IV).

Bins (per feature, fitted on training rows):

* text features, and numeric features with at most ``max_value_bins`` distinct
  non-null values: every distinct value is its own bin;
* other numeric features: rank bins ``floor(n_bins * r / n)`` with ``r`` the
  non-null values strictly below ``x`` and ``n`` the non-null count;
* NULL is a bin of its own.

A rank bin is equivalently ``sum_k [x > c_k]`` with ``c_k`` the order statistic
at 0-based position ``ceil(k * n / n_bins) - 1``; these cut values are what the
fitted model stores, so any later value (test rows) maps to the bin its rank
among the training values gives, capped at ``n_bins - 1``.

"Bad" is label 1 and "good" label 0.  In a bin, a zero bad or good count is
replaced by 1; ``b`` and ``g`` are the bin's shares of all bads and all goods,
``woe = ln(b / g)`` and ``iv = sum (b - g) * woe``.

All fitting passes run on an aggregated ``(feature, value) -> (bad, good)``
table; only cut values and per-bin weights (a few per feature) are collected.
"""

from __future__ import annotations

import json
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import NumericType, StringType

from riskframe.operators.ordering import order_statistics


@dataclass
class FeatureBins:
    feature: str
    kind: str  # 'value', 'rank' or 'edge' (a bin begins at each cut)
    text: bool = False
    cuts: list[float] = field(default_factory=list)

    def number(self, x: Column) -> Column:
        """The number of the bin that holds ``x``, which is not null."""
        return rank_bin(x, self.cuts) if self.kind == "rank" else edge_bin(x, self.cuts)


def _split_types(df: DataFrame, features: list[str]) -> tuple[list[str], list[str]]:
    types = {f.name: f.dataType for f in df.schema.fields}
    num = [c for c in features if isinstance(types[c], NumericType)]
    txt = [c for c in features if isinstance(types[c], StringType)]
    return num, txt


def value_label_counts(df: DataFrame, features: list[str], label: str) -> tuple[DataFrame, DataFrame]:
    """Numeric and text ``(feature, value, bad, good)`` tables, NULL values included."""
    num, txt = _split_types(df, features)
    bad = (F.col(label) == 1).cast("long")
    good = (F.col(label) == 0).cast("long")

    def counts(cols, cast):
        if not cols:
            return None
        wide = df.select(F.col(label), *[F.col(c).cast(cast).alias(c) for c in cols])
        long = wide.unpivot([label], cols, "feature", "value")
        return long.groupBy("feature", "value").agg(F.sum(bad).alias("bad"), F.sum(good).alias("good"))

    return counts(num, "double"), counts(txt, "string")


def fit_bins(df: DataFrame, features: list[str], label: str, n_bins: int = 10,
             max_value_bins: int = 10) -> tuple[dict[str, FeatureBins], DataFrame | None, DataFrame | None]:
    """Decide each feature's bin kind and rank cuts; also return the value-count tables."""
    num_counts, txt_counts = value_label_counts(df, features, label)
    if num_counts is not None:
        num_counts = num_counts.persist()
    bins: dict[str, FeatureBins] = {}
    _, txt = _split_types(df, features)
    for c in txt:
        bins[c] = FeatureBins(c, "value", text=True)
    if num_counts is not None:
        distinct = {r["feature"]: r["n"] for r in num_counts.where(F.col("value").isNotNull())
                    .groupBy("feature").agg(F.count(F.lit(1)).alias("n")).collect()}
        num, _ = _split_types(df, features)
        rank_feats = [c for c in num if distinct.get(c, 0) > max_value_bins]
        for c in num:
            if c not in rank_feats:
                bins[c] = FeatureBins(c, "value")
        if rank_feats:
            rows = num_counts.where(F.col("feature").isin(rank_feats) & F.col("value").isNotNull())
            weighted = rows.select("feature", "value", (F.col("bad") + F.col("good")).alias("w"))
            ranked = _weighted_rank(weighted)
            positions = {f"c{k}": F.floor((F.lit(k) * F.col("n") + F.lit(n_bins - 1)) / F.lit(n_bins)) - 1
                         for k in range(1, n_bins)}
            stats = order_statistics(ranked, "feature", "value", positions).collect()
            for r in stats:
                bins[r["feature"]] = FeatureBins(r["feature"], "rank",
                                                 cuts=[float(r[f"c{k}"]) for k in range(1, n_bins)])
    return bins, num_counts, txt_counts


def _weighted_rank(weighted: DataFrame) -> DataFrame:
    """``value_counts_with_rank`` where each distinct value already carries its row count."""
    from riskframe.operators.ordering import running_totals

    ranked = running_totals(weighted, "value", ["w"], group_cols=["feature"], prefix="cum_")
    n = weighted.groupBy("feature").agg(F.sum("w").alias("n"))
    return (ranked.join(F.broadcast(n), "feature")
            .select("feature", "value", F.col("w").alias("cnt"), (F.col("cum_w") - F.col("w")).alias("below"), "n"))


def rank_bin(x: Column, cuts: list[float]) -> Column:
    """Rank bin of ``x`` from stored cuts: the number of cuts strictly below ``x``."""
    expr = F.lit(0)
    for c in cuts:
        expr = expr + (x > F.lit(float(c))).cast("int")
    return expr


def edge_bin(x: Column, cuts: list[float]) -> Column:
    """Bin of ``x`` where a new bin begins at each cut: the number of cuts not above ``x``."""
    return F.size(F.filter(F.array(*map(F.lit, cuts)), lambda cut: cut <= x)) if cuts else F.lit(0)


def count_by_bin(bins: dict[str, FeatureBins], num_counts: DataFrame | None, txt_counts: DataFrame | None) -> DataFrame:
    """``(feature, bin_kind, bin_value, bin_text, bad, good)`` from the value-count tables."""
    parts = []
    if num_counts is not None:
        rank_feats = [b for b in bins.values() if b.kind == "rank"]
        bin_expr = None
        for b in rank_feats:
            e = rank_bin(F.col("value"), b.cuts).cast("double")
            bin_expr = F.when(F.col("feature") == b.feature, e) if bin_expr is None else bin_expr.when(
                F.col("feature") == b.feature, e)
        is_rank = F.col("feature").isin([b.feature for b in rank_feats]) if rank_feats else F.lit(False)
        kind = F.when(F.col("value").isNull(), F.lit("null")).when(is_rank, F.lit("rank")).otherwise(F.lit("value"))
        bval = F.when(F.col("value").isNull(), F.lit(None).cast("double")).when(
            is_rank, bin_expr if bin_expr is not None else F.lit(None).cast("double")).otherwise(F.col("value"))
        parts.append(num_counts.select("feature", kind.alias("bin_kind"), bval.alias("bin_value"),
                                       F.lit(None).cast("string").alias("bin_text"), "bad", "good"))
    if txt_counts is not None:
        kind = F.when(F.col("value").isNull(), F.lit("null")).otherwise(F.lit("value"))
        parts.append(txt_counts.select("feature", kind.alias("bin_kind"), F.lit(None).cast("double").alias("bin_value"),
                                       F.col("value").alias("bin_text"), "bad", "good"))
    out = parts[0]
    for p in parts[1:]:
        out = out.unionByName(p)
    return (out.groupBy("feature", "bin_kind", "bin_value", "bin_text")
            .agg(F.sum("bad").cast("bigint").alias("bad"), F.sum("good").cast("bigint").alias("good")))


def woe_columns(bin_counts: DataFrame, total_bad: Column, total_good: Column) -> DataFrame:
    b = F.try_divide(F.greatest(F.col("bad"), F.lit(1)).cast("double"), total_bad.cast("double"))
    g = F.try_divide(F.greatest(F.col("good"), F.lit(1)).cast("double"), total_good.cast("double"))
    return bin_counts.select("*", b.alias("_b"), g.alias("_g")).select(
        "*", F.log(F.try_divide(F.col("_b"), F.col("_g"))).alias("woe"))


@dataclass
class WoeModel:
    """Fitted bins and per-bin weights of evidence; applied with one ``select``."""

    bins: dict[str, FeatureBins]
    # feature -> list of (bin_kind, bin_value, bin_text, woe)
    weights: dict[str, list[tuple]]

    def woe_expr(self, feature: str) -> Column:
        """Weight of evidence of the feature's bin; 0 for a bin unseen in training.

        Lookups are literal arrays (rank bins) or literal maps (value bins), so
        the expression stays small and inside generated code for any number of
        features.
        """
        x = F.col(feature)
        fb = self.bins[feature]
        table = self.weights.get(feature, [])
        null_w = next((w for k, _, _, w in table if k == "null"), 0.0)
        if fb.kind in ("rank", "edge"):
            by_bin = {int(v): float(w) for k, v, _, w in table if k == fb.kind}
            size = len(fb.cuts) + 1
            arr = F.array(*[F.lit(by_bin[i]) if i in by_bin else F.lit(None).cast("double") for i in range(size)])
            looked = F.try_element_at(arr, fb.number(x) + 1)
        else:
            pairs = [(t if fb.text else float(v), float(w)) for k, v, t, w in table if k == "value"]
            if pairs:
                lookup = F.create_map(*[F.lit(p) for kv in pairs for p in kv])
                looked = F.try_element_at(lookup, x if fb.text else x.cast("double"))
            else:
                looked = F.lit(None).cast("double")
        return F.when(x.isNull(), F.lit(float(null_w))).otherwise(F.coalesce(looked, F.lit(0.0)))

    def bin_expr(self, feature: str) -> Column:
        """The bin value a row falls into (rank number, or the value itself; NULL for the null bin)."""
        fb = self.bins[feature]
        x = F.col(feature)
        if fb.kind in ("rank", "edge"):
            return F.when(x.isNotNull(), fb.number(x).cast("double"))
        return x.cast("string") if fb.text else x.cast("double")

    def transform(self, df: DataFrame, features: list[str] | None = None) -> DataFrame:
        """Replace each fitted feature column by its WOE; other columns pass through."""
        feats = set(features or self.bins)
        return df.select(*[self.woe_expr(c).alias(c) if c in feats and c in self.bins else F.col(c)
                           for c in df.columns])

    def transform_long(self, df: DataFrame, keys: list[str], features: list[str] | None = None) -> DataFrame:
        feats = [c for c in (features or list(self.bins)) if c in self.bins]
        items = [F.struct(F.lit(c).alias("feature"), self.woe_expr(c).alias("woe")) for c in feats]
        return df.select(*keys, F.explode(F.array(*items)).alias("e")).select(*keys, "e.feature", "e.woe")

    def save(self, spark: SparkSession, path: str) -> str:
        payload = json.dumps({"bins": {k: asdict(v) for k, v in self.bins.items()},
                              "weights": {k: [list(t) for t in v] for k, v in self.weights.items()}})
        spark.createDataFrame([(payload,)], "model string").write.mode("errorifexists").json(path)
        return path

    @staticmethod
    def load(spark: SparkSession, path: str) -> "WoeModel":
        payload = json.loads(spark.read.json(path).first()["model"])
        bins = {k: FeatureBins(**v) for k, v in payload["bins"].items()}
        weights = {k: [tuple(t) for t in v] for k, v in payload["weights"].items()}
        return WoeModel(bins, weights)


def woe_table(df: DataFrame, features: list[str], label: str, n_bins: int = 10,
              max_value_bins: int = 10) -> tuple[dict[str, FeatureBins], DataFrame]:
    """Fitted bins and the per-bin table ``(feature, bin_kind, bin_value, bin_text, bad, good, woe)``,
    left distributed (a text feature may have any number of value bins)."""
    bins, num_counts, txt_counts = fit_bins(df, features, label, n_bins, max_value_bins)
    counts = count_by_bin(bins, num_counts, txt_counts)
    totals = df.agg(F.count_if(F.col(label) == 1).alias("B"), F.count_if(F.col(label) == 0).alias("G"))
    table = woe_columns(counts, totals.select("B").scalar(), totals.select("G").scalar())
    return bins, table.select("feature", "bin_kind", "bin_value", "bin_text", "bad", "good", "_b", "_g", "woe")


def fit_woe(df: DataFrame, features: list[str], label: str, n_bins: int = 10,
            max_value_bins: int = 10) -> tuple[WoeModel, DataFrame]:
    """Fit bins and WOE; return the encoder, which holds every bin's weight, and the per-bin table."""
    bins, table = woe_table(df, features, label, n_bins, max_value_bins)
    table = table.persist()
    weights: dict[str, list[tuple]] = {}
    for r in table.select("feature", "bin_kind", "bin_value", "bin_text", "woe").collect():
        weights.setdefault(r["feature"], []).append((r["bin_kind"], r["bin_value"], r["bin_text"], r["woe"]))
    return WoeModel(bins, weights), table


def information_value(df: DataFrame, features: list[str], label: str, n_bins: int = 10,
                      max_value_bins: int = 10) -> DataFrame:
    """IV per feature with ``rank`` 1 for the most informative (ties by name)."""
    _, table = woe_table(df, features, label, n_bins, max_value_bins)
    iv = table.groupBy("feature").agg(F.sum((F.col("_b") - F.col("_g")) * F.col("woe")).alias("iv"))
    # one row per feature: the ranking window is bounded by the schema width
    w = Window.orderBy(F.col("iv").desc(), F.col("feature").asc())
    return iv.select("feature", "iv", F.row_number().over(w).cast("int").alias("rank"))


def top_bottom(iv: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` highest and ``k`` lowest IV features (ties by name)."""
    top_w = Window.orderBy(F.col("iv").desc(), F.col("feature").asc())
    bot_w = Window.orderBy(F.col("iv").asc(), F.col("feature").asc())
    top = iv.select(F.lit("top").alias("end"), F.row_number().over(top_w).cast("int").alias("rank"), "feature", "iv")
    bot = iv.select(F.lit("bottom").alias("end"), F.row_number().over(bot_w).cast("int").alias("rank"), "feature", "iv")
    return top.where(F.col("rank") <= k).unionByName(bot.where(F.col("rank") <= k))
