"""Model properties on small made-up tables: additivity of SHAP, learning a planted signal, folds."""

import itertools
import math
import random
import tempfile
import threading

import numpy as np
import pytest

from riskframe.operators import  models
from riskframe.plans import modelling
from riskframe.plans.modelling import assign_folds, encode_split, fit_learner, out_of_fold, with_split


def planted(spark, n=400, seed=1):
    rng = random.Random(seed)
    data = []
    for i in range(n):
        a, b, c = rng.random(), rng.random(), rng.random()
        y = 1 if a + 0.3 * rng.random() > 0.9 else 0
        data.append((i, a, b, c, y))
    return spark.createDataFrame(data, "SK_ID_CURR long, a double, b double, c double, TARGET int")


def expected(tree, x, known, node=0):
    """The tree's value for each row when only the ``known`` features are."""
    left, right = tree["left"][node], tree["right"][node]
    if left < 0:
        return np.full(len(x), tree["value"][node])
    low, high = (expected(tree, x, known, child) for child in (left, right))
    if tree["feature"][node] in known:
        return np.where(x[:, tree["feature"][node]] <= tree["thr"][node], low, high)
    a, b = tree["cover"][left], tree["cover"][right]
    return (a * low + b * high) / (a + b)


def random_tree(rng, depth, features):
    """A full tree with random splits, features repeating on its paths."""
    n = 2 ** (depth + 1) - 1
    inner = 2 ** depth - 1
    cover = np.array([0.0] * inner + [rng.randint(1, 50) for _ in range(n - inner)])
    for i in reversed(range(inner)):
        cover[i] = cover[2 * i + 1] + cover[2 * i + 2]
    return {"weight": rng.random(), "value": np.array([rng.gauss(0, 1) for _ in range(n)]), "cover": cover,
            "thr": np.array([rng.random() for _ in range(n)]), "feature": np.array([rng.randrange(features) if i < inner else -1 for i in range(n)]),
            "left": np.array([2 * i + 1 if i < inner else -1 for i in range(n)]), "right": np.array([2 * i + 2 if i < inner else -1 for i in range(n)])}


def test_folds_keep_class_balance(spark):
    rng = random.Random(4)
    data = [(i, 1 if rng.random() < 0.2 else 0, rng.random()) for i in range(203)]
    df = spark.createDataFrame(data, "SK_ID_CURR long, TARGET int, u double")
    folds = assign_folds(df).collect()
    assert len(folds) == 203
    for label in (0, 1):
        sizes = [sum(1 for r in folds if r["TARGET"] == label and r["fold"] == f) for f in range(1, 6)]
        assert max(sizes) - min(sizes) <= 1
        assert sizes == sorted(sizes, reverse=True)


def test_adaboost_save_and_load_score_the_same(spark):
    df = planted(spark, seed=3)
    ada = models.fit_adaboost(df, ["a", "b", "c"], rounds=3)
    path = ada.save(spark, tempfile.mkdtemp(prefix="ada-") + "/m")
    again = models.AdaBoostModel.load(spark, path)
    first = sorted(map(tuple, ada.score(df, ["SK_ID_CURR"]).collect()))
    second = sorted(map(tuple, again.score(df, ["SK_ID_CURR"]).collect()))
    assert first == second


@pytest.fixture(scope="module")
def prepared(spark):
    return encode_split(with_split(planted(spark, n=600, seed=5)), ["a", "b", "c"])


def test_out_of_fold_scores_every_applicant_once(spark, prepared):
    scores, fitted = out_of_fold(prepared, learners=("logistic",), k=3)
    rows = scores.collect()
    split = {r["SK_ID_CURR"]: r["split"] for r in prepared.raw.collect()}
    assert {r["SK_ID_CURR"]: r["split"] for r in rows} == split and len(rows) == 600
    # each fold's encoding has its own weights, as it has not seen the fold's labels
    assert len({str(model.woe.weights) for model in fitted.values()}) == 3


def test_folds_are_fitted_side_by_side(spark, monkeypatch):
    all_three = threading.Barrier(3, timeout=60)
    fit = modelling.fit_learner

    def fit_together(*args, **options):
        all_three.wait()
        return fit(*args, **options)

    monkeypatch.setattr(modelling, "fit_learner", fit_together)
    prepared = encode_split(with_split(planted(spark)), ["a", "b", "c"])
    scores, fitted = out_of_fold(prepared, learners=("logistic",), k=3)
    assert list(fitted) == [("logistic", 1), ("logistic", 2), ("logistic", 3)]
    assert scores.count() == 400
