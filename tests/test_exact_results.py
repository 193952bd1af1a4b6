"""Ties, extra columns, odd text and category counts, worked by hand or by brute force."""

import random

import numpy as np
import pytest

from riskframe.operators import encoding, features
from riskframe.operators.relational import lag_diff
from riskframe.sources.csv_exports import write_csv


@pytest.mark.parametrize("partitions", [1, 5, 40])
def test_lag_diff_with_further_columns(spark, partitions):
    rng = random.Random(1)
    rows = [(rng.choice([1, 1, 1, rng.randint(2, 300)]), m, float(rng.randint(0, 10 ** 6)), f"text {m}" * 5) for m in range(6000)]
    got = {r["month"]: r["d"] for r in lag_diff(spark.createDataFrame(rows, "id long, month int, v double, note string").repartition(7),
                                                 "id", ["month"], "v", "d", partitions).collect()}
    last = {}
    for key, month, value, _ in rows:
        assert got[month] == (value - last[key] if key in last else None)
        last[key] = value


def test_category_shares(spark):
    app = spark.createDataFrame([(1,), (2,), (3,)], "SK_ID_CURR long")
    loans = spark.createDataFrame([(1, "Active"), (1, "Active"), (1, "Closed"), (1, None), (2, " active"), (9, "Active")], "SK_ID_CURR long, status string")
    got = {(r["SK_ID_CURR"], r["column_name"], r["category"]): r["share"] for r in features.category_shares(app, {"bureau": loans}).collect()}
    assert got == {(1, "status", "Active"): 0.5, (1, "status", "Closed"): 0.25, (1, "status", None): 0.25, (2, "status", " active"): 1.0}


def test_applicant_delinquency(spark):
    app = spark.createDataFrame([(1,), (2,)], "SK_ID_CURR long")
    bureau = spark.createDataFrame([(10, 1), (11, 1), (12, 1), (12, 1), (13, 1), (14, 9)], "SK_ID_BUREAU long, SK_ID_CURR long")
    levels = spark.createDataFrame([(10, 3), (11, 0), (12, None), (14, 5), (99, 1)], "SK_ID_BUREAU long, last_2_bureau_balance_dpd_level_sum long")
    got = {r[0]: tuple(r[1:]) for r in features.applicant_delinquency(app, bureau, levels).collect()}
    assert got == {1: (3, 3, 1.5), 2: (None, None, None)}


def test_csv_export_keeps_spaces(spark, tmp_path):
    write_csv(spark.createDataFrame([(1, " padded "), (2, "   ")], "id int, t string").coalesce(1), str(tmp_path / "out"))
    back = spark.read.option("header", True).csv(str(tmp_path / "out")).collect()
    assert [r["t"] for r in back] == [" padded ", "   "]


def test_indicators_that_differ_in_case_only(spark):
    df = spark.createDataFrame([(1, "Core"), (2, "core"), (3, "x")], "id long, t string")
    names = {r["indicator"] for r in encoding.one_hot_long(df, encoding.fit_one_hot(df, ["t"]), "id").collect()}
    assert names == {"t_Core", "t_core", "t_x", "t_nan"}
