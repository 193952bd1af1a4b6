"""Forward selection for a logistic model, all candidates of a step fitted and judged together.

A step adds each remaining feature to those chosen before and fits one model for each.  The
models share their passes: in every Newton iteration the tasks sum all models' gradients and
curvatures over their rows, and the driver solves one small system for each model.  One more
pass gives every row its score under each model, and the Kolmogorov-Smirnov statistics follow
from running totals.  So the number of jobs doesn't depend on the number of candidates.
"""

from __future__ import annotations

import sys

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from riskframe.operators.metrics import ranking_quality
from riskframe.session import ship_to_workers

MOST_ITERATIONS = 50


def batch_sums(base: np.ndarray, added: np.ndarray, y: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """For each model (row), the curvature and gradient of the log-loss, summed over the rows.

    ``base`` holds the columns all models share, ``added`` one column for each model.  The
    sums are laid out as base x base, base x added, added x added, then the gradient."""
    margin = base @ weights[:, :-1].T + added * weights[:, -1]
    chance = 1.0 / (1.0 + np.exp(-np.clip(margin, -500, 500)))
    miss, spread = chance - y[:, None], chance * (1.0 - chance)
    products = (base[:, :, None] * base[:, None, :]).reshape(len(base), -1)
    return np.column_stack([spread.T @ products, (spread * added).T @ base, (spread * added * added).sum(axis=0),
                            miss.T @ base, (miss * added).sum(axis=0)])


def newton_step(sums: np.ndarray, weights: np.ndarray, penalty: float) -> np.ndarray:
    """The next weights of one model; all but the first (the intercept) are penalised."""
    shared = len(weights) - 1
    curvature = np.empty((shared + 1, shared + 1))
    curvature[:shared, :shared] = sums[:shared ** 2].reshape(shared, shared)
    curvature[shared, :shared] = curvature[:shared, shared] = sums[shared ** 2:shared * (shared + 1)]
    curvature[shared, shared] = sums[shared * (shared + 1)]
    ridge = np.full(shared + 1, penalty)
    ridge[0] = 1e-9
    return weights - np.linalg.solve(curvature + np.diag(ridge), sums[shared * (shared + 1) + 1:] + ridge * weights)


def fit_candidates(train: DataFrame, label: str, chosen: list[str], candidates: list[str], start: np.ndarray,
                   c: float = 0.01, tol: float = 1e-8) -> np.ndarray:
    """Weights (intercept, chosen features, candidate) of one logistic model for each candidate,
    minimising half their squared sum plus ``c`` times the log-loss; ``start`` begins the search
    for those that the models share."""
    weights = np.tile(np.append(start, 0.0), (len(candidates), 1))
    rows = train.select(F.col(label).cast("double"), *[F.col(f).cast("double") for f in [*chosen, *candidates]])
    shared = len(chosen) + 1

    for _ in range(MOST_ITERATIONS):
        def run(batches, weights=weights):
            total = 0.0
            for pdf in batches:
                x = pdf.to_numpy(dtype=float)
                base = np.column_stack([np.ones(len(x)), x[:, 1:shared]])
                total = total + batch_sums(base, x[:, shared:], x[:, 0], weights)
            if np.ndim(total):
                yield pd.DataFrame({"place": np.arange(total.size), "amount": total.ravel()})

        found = rows.mapInPandas(run, "place long, amount double").groupBy("place").agg(F.sum("amount").alias("amount")).toPandas()
        if found.empty:
            break
        sums = found.sort_values("place")["amount"].to_numpy().reshape(len(candidates), -1)
        moved = np.array([newton_step(s, w, 1.0 / c) for s, w in zip(sums, weights)])
        done = np.abs(moved - weights).max() < tol
        weights = moved
        if done:
            break
    return weights


def candidate_ks(train: DataFrame, label: str, chosen: list[str], candidates: list[str], weights: np.ndarray) -> list[float]:
    """The Kolmogorov-Smirnov statistic of every candidate's model on its training rows."""
    shared = [F.array(F.lit(0.0), *[F.lit(float(v)) for v in w[1:-1]]) for w in weights]
    values = F.array(F.lit(0.0), *[F.col(f).cast("double") for f in chosen])
    scores = [F.struct(F.lit(k).alias("candidate"), (F.aggregate(F.zip_with(values, shared[k], lambda x, v: x * v), F.lit(0.0), lambda s, x: s + x)
                                                     + F.col(f).cast("double") * float(weights[k, -1])).alias("score"))
              for k, f in enumerate(candidates)]
    scored = train.select(label, F.explode(F.array(*scores)).alias("s")).select(label, "s.candidate", "s.score")
    best = ranking_quality(scored, "candidate", label).collect()
    found = {r["candidate"]: r["ks"] for r in best}
    return [found.get(k) or 0.0 for k in range(len(candidates))]


def forward_select(train: DataFrame, candidates: list[str], label: str = "TARGET", tol: float = 1e-3) -> list[tuple[int, str, float]]:
    """Greedy forward selection by the training KS of a logistic model.

    Each step adds the candidate with the highest KS, the first one on ties.  Selection stops
    when the best gain is at most ``tol`` or no candidate is left.  Returns (step, feature, ks).
    """
    chosen: list[str] = []
    path: list[tuple[int, str, float]] = []
    best, start = 0.0, np.zeros(1)
    while remaining := [f for f in candidates if f not in chosen]:
        weights = fit_candidates(train, label, chosen, remaining, start)
        ks = candidate_ks(train, label, chosen, remaining, weights)
        k = int(np.argmax(ks))
        if ks[k] - best <= tol:
            break
        chosen.append(remaining[k])
        best, start = ks[k], weights[k]
        path.append((len(chosen), remaining[k], ks[k]))
    return path


ship_to_workers(sys.modules[__name__])
