"""Points scorecard: a logistic model on weights of evidence, written as points for each bin."""

from __future__ import annotations

import math

from pyspark.ml.classification import LogisticRegression
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.models import FEATURES, assemble
from riskframe.operators.woe import WoeModel

BASE_POINTS = 600.0
BASE_ODDS = 50.0  # goods for each bad at the base points
DOUBLING = 20.0  # points that double the odds
FACTOR = DOUBLING / math.log(2)

# bin -1 holds missing values; bin i holds values from from_value up to, not including, to_value
SCORECARD_SCHEMA = "feature string, bin int, from_value double, to_value double, woe double, points double"


def fit_scorecard(train: DataFrame, features: list[str], encoding: WoeModel, label: str) -> DataFrame:
    """Points of every bin, from a logistic regression on encoded training rows.

    Each feature gets its part of the log-odds and an equal share of the rest.  The result has
    a few rows for each feature.  A bin without training rows has the weight 0.
    """
    rows = []
    if features:
        model = LogisticRegression(featuresCol=FEATURES, labelCol=label).fit(assemble(train, features))
        share = (BASE_POINTS - FACTOR * (math.log(BASE_ODDS) + model.intercept)) / len(features)
        for feature, coefficient in zip(features, model.coefficients):
            cuts = encoding.bins[feature].cuts
            weights = {-1 if kind == "null" else int(number): woe for kind, number, _, woe in encoding.weights[feature]}
            for number, low, high in [(-1, None, None), *zip(range(len(cuts) + 1), [None, *cuts], [*cuts, None])]:
                woe = float(weights.get(number, 0.0))
                rows.append((feature, number, low, high, woe, float(share - FACTOR * coefficient * woe)))
    return train.sparkSession.createDataFrame(rows, SCORECARD_SCHEMA)


def score_points(applicants: DataFrame, scorecard: DataFrame, encoding: WoeModel, keep: list[str]) -> DataFrame:
    """One row per applicant and feature: bin, points, points lost to the best bin, and the rank of that loss.

    ``applicants`` holds the features' own values.  An applicant's points add up to the score.
    """
    points: dict[str, list[float]] = {}
    for r in scorecard.orderBy("feature", "bin").collect():  # a few rows for each feature
        points.setdefault(r["feature"], []).append(r["points"])
    cells = []
    for feature, of_bin in points.items():
        number = F.coalesce(encoding.bin_expr(feature).cast("int"), F.lit(-1))
        got = F.element_at(F.array(*map(F.lit, of_bin)), number + 2)
        # sorted by the negative loss, then by name
        cells.append(F.struct((got - max(of_bin)).alias("gap"), F.lit(feature).alias("feature"), number.alias("bin"), got.alias("points")))
    empty = F.array().cast("array<struct<gap:double,feature:string,bin:int,points:double>>")
    ranked = applicants.select(*keep, F.array_sort(F.array(*cells)).alias("cells") if cells else empty.alias("cells"))
    score = F.aggregate("cells", F.lit(0.0), lambda total, cell: total + cell["points"])
    log_odds = F.lit(math.log(1 / BASE_ODDS)) - (F.col("score") - BASE_POINTS) / FACTOR
    return ranked.withColumn("score", score).select(*keep, "score", F.posexplode("cells").alias("position", "cell")).select(
        *keep, "cell.feature", "cell.bin", "cell.points", (0.0 - F.col("cell.gap")).alias("lost"),
        (F.col("position") + 1).alias("reason"), "score", (1 / (1 + F.exp(-log_odds))).alias("probability"))
