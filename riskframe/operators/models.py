"""Default-risk classifiers on MLlib, plus discrete AdaBoost built from MLlib stumps.

Every fit is a distributed MLlib job over a cached, assembled training table;
only fitted models (bounded by trees x depth, or one weight per feature) live
on the driver.
"""

from __future__ import annotations

import math
from dataclasses import dataclass

from pyspark.ml.classification import (DecisionTreeClassifier, GBTClassifier, LogisticRegression,
                                       RandomForestClassifier)
from pyspark.ml.feature import VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FEATURES = "features"


def assemble(df: DataFrame, features: list[str], out: str = FEATURES) -> DataFrame:
    return VectorAssembler(inputCols=features, outputCol=out, handleInvalid="keep").transform(df)


def gbt(max_iter: int = 100, max_depth: int = 3, step: float = 0.1, subsample: float = 1.0, seed: int = 42,
        label: str = "TARGET") -> GBTClassifier:
    return GBTClassifier(featuresCol=FEATURES, labelCol=label, maxIter=max_iter, maxDepth=max_depth,
                         stepSize=step, subsamplingRate=subsample, seed=seed)


def random_forest(trees: int = 50, max_depth: int = 10, seed: int = 42, label: str = "TARGET") -> RandomForestClassifier:
    """Bagged entropy trees, square root of the feature count tried per split."""
    return RandomForestClassifier(featuresCol=FEATURES, labelCol=label, numTrees=trees, impurity="entropy",
                                  featureSubsetStrategy="sqrt", maxDepth=max_depth, bootstrap=True, seed=seed)


def extra_trees(trees: int = 50, max_depth: int = 10, seed: int = 42, label: str = "TARGET") -> RandomForestClassifier:
    """Randomised entropy trees on the full sample (no bootstrap), random features per split.

    MLlib picks the best threshold among binned candidates instead of drawing it
    at random; the randomness comes from the feature subsets alone.
    """
    return RandomForestClassifier(featuresCol=FEATURES, labelCol=label, numTrees=trees, impurity="entropy",
                                  featureSubsetStrategy="sqrt", maxDepth=max_depth, bootstrap=False,
                                  subsamplingRate=1.0, seed=seed)


def logistic(rows: int, c: float = 0.01, label: str = "TARGET") -> LogisticRegression:
    """L2 logistic regression minimising 0.5*||w||^2 + C * sum(log-loss).

    MLlib minimises mean(log-loss) + regParam/2 * ||w||^2, the same objective
    divided by C*n, so regParam = 1 / (C * n); features are not standardised.
    """
    return LogisticRegression(featuresCol=FEATURES, labelCol=label, regParam=1.0 / (c * max(rows, 1)),
                              elasticNetParam=0.0, standardization=False, fitIntercept=True,
                              maxIter=300, tol=1e-8)


def positive_probability(prob_col: str = "probability") -> Column:
    return vector_to_array(F.col(prob_col))[1]


def score_with(model, assembled: DataFrame, keys: list[str]) -> DataFrame:
    """(keys..., score, prediction) from a fitted MLlib classifier."""
    scored = model.transform(assembled)
    s = positive_probability()
    return scored.select(*keys, s.alias("score"), (s >= 0.5).cast("int").alias("prediction"))


@dataclass
class Stump:
    feature: int
    threshold: float | None
    left: int
    right: int
    alpha: float

    def predict(self, features: list[str]) -> Column:
        if self.threshold is None:
            return F.lit(self.left)
        x = F.col(features[self.feature])
        return F.when(x <= F.lit(self.threshold), F.lit(self.left)).otherwise(F.lit(self.right))


@dataclass
class AdaBoostModel:
    """Discrete AdaBoost over one-split trees; the score is the weighted vote share for class 1."""

    features: list[str]
    stumps: list[Stump]

    def score_expr(self) -> Column:
        total = sum(s.alpha for s in self.stumps)
        if not self.stumps or total <= 0:
            return F.lit(0.5)
        votes = sum((s.predict(self.features) == 1).cast("double") * F.lit(s.alpha) for s in self.stumps)
        return votes / F.lit(total)

    def score(self, df: DataFrame, keys: list[str]) -> DataFrame:
        s = self.score_expr()
        return df.select(*keys, s.alias("score"), (s >= 0.5).cast("int").alias("prediction"))

    def save(self, spark, path: str) -> str:
        """Write the stumps (one JSON row) so the model can be reloaded and applied unchanged."""
        import json
        from dataclasses import asdict

        payload = json.dumps({"features": self.features, "stumps": [asdict(st) for st in self.stumps]})
        spark.createDataFrame([(payload,)], "model string").write.mode("errorifexists").json(path)
        return path

    @staticmethod
    def load(spark, path: str) -> "AdaBoostModel":
        import json

        payload = json.loads(spark.read.json(path).first()["model"])
        return AdaBoostModel(payload["features"], [Stump(**st) for st in payload["stumps"]])


def _leaf_error(node) -> tuple[float, float]:
    """(weight misclassified, total weight) of a leaf from its weighted class counts."""
    stats = list(node.impurityStats().stats())
    pred = int(round(node.prediction()))
    total = float(sum(stats))
    return total - float(stats[pred] if pred < len(stats) else 0.0), total


def _stump_of(tree_model) -> tuple[int, float | None, int, int, float]:
    """Split and leaf classes of a depth-1 tree, and its weighted training error."""
    root = tree_model._java_obj.rootNode()
    if not root.getClass().getSimpleName().startswith("Internal"):
        p = int(round(root.prediction()))
        miss, total = _leaf_error(root)
        return 0, None, p, p, (miss / total if total else 0.5)
    split = root.split()
    lm, lt = _leaf_error(root.leftChild())
    rm, rt = _leaf_error(root.rightChild())
    err = (lm + rm) / (lt + rt) if (lt + rt) else 0.5
    return (int(split.featureIndex()), float(split.threshold()), int(round(root.leftChild().prediction())),
            int(round(root.rightChild().prediction())), err)


def fit_adaboost(train: DataFrame, features: list[str], label: str = "TARGET", rounds: int = 50,
                 max_bins: int = 32) -> AdaBoostModel:
    """Discrete AdaBoost: each round fits a weighted MLlib stump; its weight is
    ln((1 - e) / e) from its weighted error e; misclassified rows gain weight.

    Row weights are an expression of the stumps so far (exp of the summed
    weights of the stumps that miss the row), so the training table is cached
    once and lineage never grows with the rounds.  The weighted error comes
    from the fitted stump's weighted leaf counts, so a round is one MLlib fit.
    Stops early when e reaches 0 or 0.5.
    """
    # a label known to be binary saves every fit a pass that counts the classes
    y = F.col(label).cast("double").alias("_y", metadata={"ml_attr": {"type": "binary"}})
    data = assemble(train, features).select(*features, FEATURES, y).persist()
    stumps: list[Stump] = []
    y = F.col("_y")
    for _ in range(rounds):
        if stumps:
            shift = sum(s.alpha for s in stumps)
            miss = sum((s.predict(features) != y.cast("int")).cast("double") * F.lit(s.alpha) for s in stumps)
            w = F.exp(miss - F.lit(shift))
        else:
            w = F.lit(1.0)
        weighted = data.select(FEATURES, "_y", *features, w.alias("_w"))
        tree = DecisionTreeClassifier(featuresCol=FEATURES, labelCol="_y", weightCol="_w", maxDepth=1,
                                      maxBins=max_bins).fit(weighted)
        f, thr, left, right, e = _stump_of(tree)
        cand = Stump(f, thr, left, right, 0.0)
        if e <= 0.0:
            cand.alpha = 1.0 if not stumps else max(s.alpha for s in stumps)
            stumps.append(cand)
            break
        if e >= 0.5:
            if not stumps:
                cand.alpha = 1e-6
                stumps.append(cand)
            break
        cand.alpha = math.log((1.0 - e) / e)
        stumps.append(cand)
    data.unpersist()
    return AdaBoostModel(features, stumps)
