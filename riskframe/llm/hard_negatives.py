"""Mine hard negatives for contrastive training from labelled vectors.

An anchor's positives are its nearest vectors of the same label.  For each positive, the hard
negatives are the nearest vectors of other labels whose score lies in a window below the
positive's: close enough to teach something, but not so close that the label may be wrong.
Scores are inner products of whole numbers, so every cluster finds the same order.

Both are threshold joins of the anchors with all vectors, in blocks.  A block's vectors are
indexed by dimension, without those first dimensions whose norm is too small to lift any score
to the threshold.  Partial scores are summed dimension by dimension, the last ones first; a
vector goes as soon as they and the norms that remain cannot reach any anchor's threshold.
Thresholds start high.  Windows that don't fill are searched again with lower ones, down to
their lower end, so nothing is missed.

Vectors without an id, a label or a vector, or with a null component, take no part.  Of several
rows with one id, the smallest by label and vector counts.  Shorter vectors are filled up with
zeros.  Equal scores are ordered by id.  Norms must stay below 2**31, so that scores fit 63 bits.
"""

from __future__ import annotations

import sys

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.session import ship_to_workers, work_path

#: Vectors and windows in a block.
BLOCK_ROWS = 2048
#: How far thresholds come down from a window's upper end, as shares of its height.
STEPS = (0.3, 0.4, 0.6, 1.0)
#: Parts in which the dimensions are summed.
PARTS = 4

FOUND = "anchor_id long, positive_id long, vec_id long, score long"


def quantize(vector: Column, steps: int) -> Column:
    """Components as whole numbers of ``steps`` to one, rounded down; those that aren't finite become null."""
    def whole(x: Column) -> Column:
        x = x.cast("double") * steps
        return F.when(F.abs(x) < float("inf"), F.floor(x))  # NaN is above infinity

    return F.transform(vector, whole)


def indexed(vectors: np.ndarray, least: float) -> np.ndarray:
    """For each vector, the number of first dimensions whose norm stays below ``least``."""
    return (np.sqrt(np.cumsum(vectors.astype(float) ** 2, axis=1)) < least).sum(axis=1)


def reaching(asked: np.ndarray, vectors: np.ndarray, thresholds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The places of ``vectors`` that may reach the threshold of any of ``asked``, and all their scores."""
    norms = np.linalg.norm(asked.astype(float), axis=1)
    with np.errstate(divide="ignore", invalid="ignore"):
        omitted = indexed(vectors, np.nanmin(np.where(norms > 0, thresholds / norms, np.where(thresholds > 0, np.inf, -np.inf))))
    dims = vectors.shape[1]
    index = np.where(np.arange(dims) < omitted[:, None], 0, vectors)
    before = np.sqrt(np.concatenate([np.zeros((len(vectors), 1)), np.cumsum(vectors.astype(float) ** 2, axis=1)], axis=1))
    alive, scores = np.arange(len(vectors)), np.zeros((len(asked), len(vectors)), asked.dtype)
    for part in reversed(np.array_split(np.arange(dims), PARTS)):
        if not len(part):
            continue
        scores = scores + asked[:, part] @ index[alive][:, part].T
        remaining = before[alive, np.maximum(part[0], omitted[alive])]
        slack = 1 + 1e-9 * np.abs(thresholds)
        may = (scores + norms[:, None] * remaining * (1 + 1e-9) >= (thresholds - slack)[:, None]).any(axis=0)
        alive, scores = alive[may], scores[:, may]
    return alive, scores + asked @ (vectors[alive] - index[alive]).T


def best(scores: np.ndarray, ids: np.ndarray, most: int) -> np.ndarray:
    """The places of the highest scores, ties by id."""
    if len(scores) > most:
        places = np.flatnonzero(scores >= np.partition(scores, -most)[-most])
    else:
        places = np.arange(len(scores))
    return places[np.lexsort((ids[places], -scores[places]))[:most]]


def matrix(table: pa.Table, dims: int) -> np.ndarray:
    return table["vector"].combine_chunks().flatten().to_numpy(zero_copy_only=False).reshape(table.num_rows, dims)


def search(rows: DataFrame, windows: DataFrame, dims: int, same_label: bool, most: int) -> DataFrame:
    """The ``most`` best vectors of every window, as far as they reach its threshold."""
    def run(left: pa.Table, right: pa.Table) -> pa.Table:
        found: list[tuple[np.ndarray, ...]] = []
        if left.num_rows and right.num_rows:
            vectors, asked = matrix(left, dims), matrix(right, dims)
            largest = np.linalg.norm(vectors.astype(float), axis=1).max() * np.linalg.norm(asked.astype(float), axis=1).max()
            exact = float if largest < 2 ** 53 else np.int64  # sums of whole numbers below 2**53 are exact
            ids, labels = (left[c].to_numpy() for c in ("vec_id", "label"))
            anchors, positives, of, thresholds, ceilings = (
                right[c].to_numpy() for c in ("anchor_id", "positive_id", "label", "threshold", "ceiling"))
            _, first, place = np.unique(anchors, return_index=True, return_inverse=True)
            lowest = np.full(len(first), np.inf)
            np.minimum.at(lowest, place, thresholds)
            alive, scores = reaching(asked[first].astype(exact), vectors.astype(exact), lowest)
            ids, labels = ids[alive], labels[alive]
            for k, row in enumerate(place):
                fits = (labels == of[k]) == same_label
                fits &= (scores[row] >= thresholds[k]) & (scores[row] <= ceilings[k]) & (ids != anchors[k])
                there = np.flatnonzero(fits)
                there = there[best(scores[row][there], ids[there], most)]
                found.append((np.full(len(there), anchors[k]), np.full(len(there), positives[k]), ids[there], scores[row][there].astype(np.int64)))
        columns = [np.concatenate(c) for c in zip(*found)] if found else [np.array([], np.int64)] * 4
        return pa.table(dict(zip(("anchor_id", "positive_id", "vec_id", "score"), columns)))

    def blocks(table: DataFrame) -> int:
        return -(-table.count() // BLOCK_ROWS)

    def spread(column: str, n: int) -> Column:
        return F.explode(F.sequence(F.lit(0), F.lit(max(n, 1) - 1))).alias(column)

    n_rows, n_windows = blocks(rows), blocks(windows)
    left = rows.select("vec_id", "label", "vector", F.pmod(F.xxhash64("vec_id"), F.lit(max(n_rows, 1))).cast("int").alias("block"), spread("asks", n_windows))
    right = windows.select("anchor_id", "positive_id", "label", "vector", "threshold", "ceiling",
                           F.pmod(F.xxhash64("anchor_id"), F.lit(max(n_windows, 1))).cast("int").alias("asks"), spread("block", n_rows))
    near = left.groupBy("block", "asks").cogroup(right.groupBy("block", "asks")).applyInArrow(run, FOUND)
    order = Window.partitionBy("anchor_id", "positive_id").orderBy(F.desc("score"), "vec_id")
    return near.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most)


def fill_windows(rows: DataFrame, windows: DataFrame, dims: int, longest: float, same_label: bool, most: int) -> DataFrame:
    """The ``most`` best vectors of every window (``ceiling`` down to ``floor``), all if fewer."""
    spark, done, key = rows.sparkSession, [], ["anchor_id", "positive_id"]
    reach = F.col("norm") * longest + 1
    top, bottom = F.least(F.col("ceiling"), reach), F.greatest(F.col("floor"), -reach)
    for step in STEPS:
        tried = windows.withColumn("threshold", F.floor(F.greatest(top - (top - bottom) * step, bottom)) if step < 1 else F.col("floor"))
        search(rows, tried, dims, same_label, most).write.parquet(path := work_path(spark, "window-fill"))
        found = spark.read.parquet(path)
        if step == STEPS[-1]:
            done.append(found)
            break
        full = found.where(F.col("rank") == most).select(key)
        done.append(found.join(full, key, "left_semi"))
        windows.join(full, key, "left_anti").write.parquet(path := work_path(spark, "open-windows"))
        windows = spark.read.parquet(path)
        if windows.isEmpty():
            break
    filled = done[0]
    for more in done[1:]:
        filled = filled.union(more)
    return filled


def hard_negatives(vectors: DataFrame, anchors: Column, positives: int = 5, negatives: int = 10,
                   least_percent: int = 30, most_percent: int = 90) -> DataFrame:
    """``anchor_id``, ``positive_id``, ``rank``, ``negative_id``, ``positive_score`` and ``negative_score``.

    ``vectors`` has the columns ``vec_id``, ``label`` and ``vector`` (whole numbers); ``anchors``
    is the condition on them that makes a row an anchor.  A negative's score is between
    ``least_percent`` and ``most_percent`` of the positive's.
    """
    spark = vectors.sparkSession
    usable = vectors.where(F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.col("vector").isNotNull()
                           & ~F.exists("vector", lambda x: x.isNull()))
    single = usable.groupBy("vec_id").agg(F.min(F.struct("label", "vector")).alias("row")).select("vec_id", "row.*")
    dims = usable.agg(F.max(F.size("vector"))).first()[0] or 1
    padded = F.concat("vector", F.array_repeat(F.lit(0).cast("long"), F.lit(dims) - F.size("vector")))
    norm = F.sqrt(F.aggregate("vector", F.lit(0.0), lambda s, x: s + x.cast("double") * x))
    single.select("vec_id", F.xxhash64("label").alias("label"), padded.alias("vector"), norm.alias("norm"),
                  F.coalesce(anchors, F.lit(False)).alias("is_anchor")).write.parquet(path := work_path(spark, "vectors"))
    rows = spark.read.parquet(path)
    longest = rows.agg(F.max("norm")).first()[0] or 0.0
    limit = F.lit(2 ** 62)
    asked = rows.where("is_anchor").select(F.col("vec_id").alias("anchor_id"), "label", "vector", "norm")
    nearest = fill_windows(rows, asked.select("*", F.lit(0).cast("long").alias("positive_id"), limit.alias("ceiling"), (-limit).alias("floor")),
                           dims, longest, True, positives)

    def share(x: Column, percent: int) -> Column:
        """So many percent, rounded down; hundreds and the rest apart, as the product may exceed 63 bits."""
        rest = F.pmod(x, F.lit(100))
        hundreds = F.call_function("div", x - rest, F.lit(100))
        return hundreds * percent + F.floor(rest * percent / 100)

    chosen = nearest.select("anchor_id", F.col("vec_id").alias("positive_id"), F.col("score").alias("positive_score"))
    windows = chosen.join(asked, "anchor_id").withColumns({
        "ceiling": share(F.col("positive_score"), most_percent), "floor": -share(-F.col("positive_score"), least_percent)})
    windows.where("floor <= ceiling").write.parquet(path := work_path(spark, "negative-windows"))
    windows = spark.read.parquet(path)
    return (fill_windows(rows, windows.drop("positive_score"), dims, longest, False, negatives)
            .join(windows.select("anchor_id", "positive_id", "positive_score"), ["anchor_id", "positive_id"])
            .select("anchor_id", "positive_id", "rank", F.col("vec_id").alias("negative_id"), "positive_score", F.col("score").alias("negative_score")))


ship_to_workers(sys.modules[__name__])
