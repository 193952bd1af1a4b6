"""Hard negatives against a search of all pairs."""

import random

import pytest
from pyspark.sql import functions as F

from riskframe.llm import hard_negatives as module
from riskframe.llm.hard_negatives import hard_negatives, quantize

VECTORS = "vec_id long, label int, vector array<long>"


def brute_force(rows, positives, negatives):
    known = {}
    for i, label, vector in rows:
        if i is not None and label is not None and vector is not None and None not in vector:
            known[i] = min(known.get(i, (label, vector)), (label, vector))
    found = []
    for a, (label, vector) in known.items():
        if a % 10:
            continue
        scored = sorted((-sum(x * y for x, y in zip(vector, v)), i, other) for i, (other, v) in known.items() if i != a)
        for p, i, _ in [s for s in scored if s[2] == label][:positives]:
            fits = [(s, n) for s, n, other in scored if other != label and 30 * -p <= 100 * -s <= 90 * -p][:negatives]
            found += [(a, i, rank, n, -p, -s) for rank, (s, n) in enumerate(fits, 1)]
    return sorted(found)


@pytest.mark.parametrize("block_rows,size", [(7, 20), (2048, 20), (50, 10 ** 9)])
def test_equals_brute_force(frame, monkeypatch, block_rows, size):
    monkeypatch.setattr(module, "BLOCK_ROWS", block_rows)
    rng = random.Random(size)
    rows = [(i, rng.choice([0, 1, 1, 1, 2]), [rng.randint(-size, size) for _ in range(5)]) for i in range(150)]
    rows += [(200 + i, 1, rows[3][2]) for i in range(20)]  # ties
    rows += [(300, 9, [1, 1, 1, 1, 1]), (310, 1, [0] * 5), (None, 1, [1] * 5), (320, None, [1] * 5), (330, 1, None), (340, 1, [1, None]),
             (350, 2, [size, size]), rows[0], (1, 2, [0] * 5)]
    found = hard_negatives(frame(rows, VECTORS), F.col("vec_id") % 10 == 0, positives=3, negatives=4)
    assert sorted(map(tuple, found.collect())) == brute_force(rows, 3, 4)


def test_empty_tables_and_no_anchors(frame):
    table = frame([(1, 1, [1, 2]), (2, 1, [])], VECTORS)
    assert hard_negatives(table.limit(0), F.col("vec_id") == 1).collect() == []
    assert hard_negatives(table, F.col("vec_id") == 7).collect() == []


def test_quantize_rounds_down_and_drops_what_is_not_finite(frame):
    rows = frame([([0.5, -0.001, None, float("nan"), float("-inf")],)], "v array<float>")
    assert rows.select(quantize(F.col("v"), 256)).first()[0] == [128, -1, None, None, None]
