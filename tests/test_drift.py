"""Feature drift against a direct count on made-up rows."""

import math
import random
from collections import Counter

import pytest

from riskframe.operators.drift import feature_drift


def expected(old, new, ranked):
    """Missing shares, unseen values and stability index, value by value."""
    known = [x for x in old if x is not None]

    def bin_of(x):
        if x is None:
            return "null"
        if ranked:
            return min(10 * sum(v < x for v in known) // len(known), 9)
        return (x,) if x in known else "unseen"

    p, q = Counter(map(bin_of, old)), Counter(map(bin_of, new))
    shares = [(max(p[b], 1) / len(old), max(q[b], 1) / len(new)) for b in p | q]
    return p["null"] / len(old), q["null"] / len(new), q["unseen"], sum((b - a) * math.log(b / a) for a, b in shares)


def test_two_values(spark):
    rows = [(i >= 90, False) for i in range(100)] + [(i >= 70, True) for i in range(100)]
    (r,) = feature_drift(spark.createDataFrame([(int(x), new) for x, new in rows], "x int, new boolean"), ["x"], "new").collect()
    assert r["psi"] == pytest.approx(0.269985, abs=1e-6) and (r["old_missing"], r["unseen"]) == (0, 0)


def test_all_kinds_of_bins(spark):
    rng = random.Random(3)

    def row(new):
        return (rng.choice([None, float(int(rng.gauss(5 if new else 0, 9)))]), rng.randrange(7 if new else 4), rng.choice("abcXY" if new else ["a", "b", None]),
                1.5 if new else None, new)

    rows = [row(i % 3 == 0) for i in range(900)]
    names = ["ranked", "few", "text", "late"]
    got = {r["feature"]: tuple(r)[1:] for r in feature_drift(
        spark.createDataFrame(rows, "ranked double, few int, text string, late double, new boolean"), names, "new").collect()}
    for i, name in enumerate(names):
        old, new = ([r[i] for r in rows if r[-1] is flag] for flag in (False, True))
        assert got[name] == pytest.approx(expected(old, new, name == "ranked")), name
    assert got["few"][2] > 0 and got["late"][2] == 300
