"""Selected model input and model comparison on made-up applicants with a planted signal."""

import math
import random

import pytest
from riskframe.plans.modelling import compare_models, encode_split, fit_learner, with_split

SCHEMA = "SK_ID_CURR long, TARGET int, signal double, copy double, noise double, sparse double"


def applicants(n=900):
    rng = random.Random(8)
    rows = []
    for i in range(n):
        signal = None if i % 11 == 0 else rng.random()
        bad = int((signal or 0.5) + 0.4 * rng.random() > 1.0)
        rows.append((i, bad, signal, None if signal is None else 2 * signal + 1e-3 * rng.random(), 1.0, rng.random() if i % 3 == 0 else None))
    return rows


@pytest.fixture(scope="module")
def split(spark):
    return with_split(spark.createDataFrame(applicants(), SCHEMA)).checkpoint()


def test_models_are_compared_on_the_same_applicants(spark, split):
    p = encode_split(split, ["signal", "noise"])
    rows = compare_models(p, learners=("logistic",), k=2).orderBy("rank").collect()
    assert {r["model"] for r in rows} == {"single", "logistic", "stack"} and [r["rank"] for r in rows] == [1, 2, 3]
    assert {r["test_rows"] for r in rows} == {p.test.count()} and all(r["auc"] > 0.8 and r["ks"] > 0.4 for r in rows)
    assert rows[0]["auc"] >= rows[1]["auc"] >= rows[2]["auc"]
