"""Hand-worked cases and brute-force checks of the operators, on rows built here."""

import math
import random

import pandas as pd
from pyspark.sql import functions as F

from riskframe.operators import cleaning, encoding, features
from riskframe.operators.ordering import running_totals
from riskframe.operators.relational import lag_diff
from riskframe.operators.woe import fit_woe


def rows(df, *cols):
    return sorted(tuple(r[c] for c in cols) for r in df.collect())


def test_renewal_delay_examples(spark):
    xs = [0, 1, 7320, 9150, 9151, 16470, 16471, None]
    df = spark.createDataFrame([(i, 0.0 if x is None else float(x), None if x is None else 0.0, 1.0, 1.0)
                                for i, x in enumerate(xs)],
                               "SK_ID_CURR long, DAYS_ID_PUBLISH double, DAYS_BIRTH double, AMT_INCOME_TOTAL double, "
                               "CNT_FAM_MEMBERS double")
    out = dict(rows(features.application_renewal_features(df), "SK_ID_CURR", "id_renewal_days_delay"))
    assert [out[i] for i in range(len(xs))] == [None, -1, -1, -1, 1, 7320, 1, None]


def test_bureau_window_sum(spark):
    df = spark.createDataFrame([(1, -30.0, 2.0), (1, -31.0, 5.0), (2, -90.0, 1.0), (3, -5.0, None)],
                               "SK_ID_CURR long, DAYS_CREDIT double, CNT_CREDIT_PROLONG double")
    df = df.select("*", F.lit(None).cast("double").alias("AMT_CREDIT_SUM_DEBT"),
                   F.lit(None).cast("double").alias("AMT_CREDIT_SUM"))
    out = dict(rows(features.bureau_features(df), "SK_ID_CURR", "last_30_CNT_CREDIT_PROLONG_sum"))
    assert out == {1: 2.0, 2: None, 3: 0.0}
    totals = rows(features.bureau_features(df), "SK_ID_CURR", "bureau_total_customer_debt")
    assert all(v == 0.0 for _, v in totals)


def test_credit_card_example(spark):
    df = spark.createDataFrame(
        [(1, 10, -3, 100.0, 1.0), (1, 11, -2, 160.0, 4.0), (1, 10, -1, 130.0, 3.0), (2, 20, -1, 50.0, 2.0)],
        "SK_ID_CURR long, SK_ID_PREV long, MONTHS_BALANCE int, AMT_BALANCE double, CNT_INSTALMENT_MATURE_CUM double")
    df = df.select("*", F.lit(1.0).alias("AMT_DRAWINGS_ATM_CURRENT"), F.lit(2.0).alias("AMT_DRAWINGS_CURRENT"))
    out = {r["SK_ID_CURR"]: r for r in features.credit_card_features(df).collect()}
    assert (out[1]["credit_card_total_installments"], out[1]["credit_card_number_of_loans"],
            out[1]["credit_card_installments_per_loan"], out[1]["credit_card_monthly_diff"]) == (7.0, 2, 3.5, 15.0)
    assert (out[2]["credit_card_total_installments"], out[2]["credit_card_number_of_loans"],
            out[2]["credit_card_monthly_diff"]) == (2.0, 1, None)
    assert out[1]["credit_card_cash_card_ratio"] == 0.5


def test_pos_cash_example(spark):
    df = spark.createDataFrame([(1, 10, -1, 0), (1, 10, -13, 5), (1, 11, -12, 3), (2, 20, -2, 7), (3, 30, -20, 1)],
                               "SK_ID_CURR long, SK_ID_PREV long, MONTHS_BALANCE int, SK_DPD int")
    out = {r[0]: tuple(r[1:]) for r in features.pos_cash_features(df).collect()}
    assert out[1] == (1, 3, 1, 5)
    assert out[2] == (1, 7, None, None)
    assert out[3] == (None, None, None, None)


def test_installment_example(spark):
    df = spark.createDataFrame([(1, -30.0, -20.0, 100.0, 100.0), (1, -29.0, -25.0, 100.0, 120.0),
                                (1, -10.0, -16.0, 100.0, 70.0), (1, -5.0, None, 100.0, None)],
                               "SK_ID_CURR long, DAYS_INSTALMENT double, DAYS_ENTRY_PAYMENT double, "
                               "AMT_INSTALMENT double, AMT_PAYMENT double")
    r = features.installment_features(df).first()
    assert tuple(r[1:]) == (-2.0, -10.0, 3, 3)
    r2 = features.installment_features(df, count_flagged=True).first()
    assert tuple(r2[3:]) == (1, 1)
    dpd = rows(features.installment_days_past_due(df), "DAYS_INSTALMENT", "DPD", "DBD")
    assert dpd == [(-30.0, 10.0, 0.0), (-29.0, 4.0, 0.0), (-10.0, 0.0, 6.0), (-5.0, 0.0, 0.0)]


def test_rank_bins_follow_ranks(spark):
    random.seed(3)
    vals = [random.choice([1.5, 2.5, 7.0, None]) if i % 7 == 0 else random.random() for i in range(400)]
    df = spark.createDataFrame([(v, i % 3 == 0 and 1 or 0) for i, v in enumerate(vals)], "x double, TARGET int")
    model, _ = fit_woe(df, ["x"], "TARGET")
    present = sorted(v for v in vals if v is not None)
    n = len(present)
    binned = model.transform(df.select("x", F.col("x").alias("y")), ["x"])
    bins_by_value = {}
    fb = model.bins["x"]
    for v in set(present):
        below = sum(1 for p in present if p < v)
        bins_by_value[v] = min(9, (10 * below) // n)
        got = sum(1 for c in fb.cuts if v > c)
        assert got == bins_by_value[v]
    assert binned.count() == len(vals)


def test_running_totals_brute_force(spark):
    random.seed(7)
    data = [(random.choice("ab"), random.choice([random.random(), 0.5, 0.25]), i, random.randint(0, 5))
            for i in range(300)]
    df = spark.createDataFrame(data, "g string, x double, tie long, v long")
    for asc in (True, False):
        out = running_totals(df, "x", ["v"], group_cols=["g"], tie_cols=["tie"], ascending=asc, slices=8)
        got = {(r["g"], r["tie"]): r["cum_v"] for r in out.collect()}
        for g in "ab":
            part = sorted((d for d in data if d[0] == g), key=lambda d: ((d[1] if asc else -d[1]), d[2]))
            acc = 0
            for d in part:
                acc += d[3]
                assert got[(g, d[2])] == acc


def test_lag_diff_brute_force(spark):
    random.seed(11)
    data = [(random.choice([1, 2, 3]), random.randint(-4, -1), random.choice([10, 11]),
             random.choice([None, float(random.randint(0, 9))])) for _ in range(120)]
    data += [(9, random.randint(-4, -1), random.choice([10, 11]), float(random.randint(0, 9))) for _ in range(200)]
    df = spark.createDataFrame(data, "k long, m int, p long, v double")
    out = lag_diff(df, "k", ["m", "p", "v"], "v", "d", partitions=7).collect()
    assert sorted(map(str, out)) == sorted(map(str, lag_diff(df, "k", ["m", "p", "v"], "v", "d").collect()))
    pdf = pd.DataFrame(data, columns=["k", "m", "p", "v"])
    expected = []
    for _, grp in pdf.groupby("k"):
        grp = grp.sort_values(["m", "p", "v"], na_position="first")
        prev = None
        first = True
        for r in grp.itertuples():
            vv = None if pd.isna(r.v) else r.v
            d = None if first or vv is None or prev is None else vv - prev
            expected.append((r.k, r.m, r.p, vv, d))
            prev, first = vv, False
    got = sorted(((r["k"], r["m"], r["p"], r["v"], r["d"]) for r in out), key=str)
    assert got == sorted(expected, key=str)


def test_binary_and_one_hot_encoding(spark):
    df = spark.createDataFrame([(1, "Y", "a", None, "x"), (2, "N", None, "b", "y"), (3, "Y", "a", "c", "z ")],
                               "SK_ID_CURR long, two string, one_null string, three string, free string")
    codes = encoding.fit_binary_codes(df)
    assert set(codes) == {"two", "one_null"}
    got = rows(encoding.binary_codes_long(df, codes, "SK_ID_CURR"), "SK_ID_CURR", "column_name", "code")
    assert (1, "two", 1) in got and (2, "two", 0) in got and (2, "one_null", 1) in got and (1, "one_null", 0) in got
    levels = encoding.fit_one_hot(df, ["three", "free"])
    long = encoding.one_hot_long(df, levels, "SK_ID_CURR")
    per = long.groupBy("SK_ID_CURR", "source_column").agg(F.sum("value").alias("s")).collect()
    assert all(r["s"] == 1 for r in per)
    names = {r["indicator"] for r in long.collect()}
    assert {"three_b", "three_c", "three_nan", "free_z ", "free_nan"} <= names


def test_cleaning_rules(spark):
    df = spark.createDataFrame([(1, "xna", -40000.0, float("nan")), (2, "XNA", -40001.0, 5.0)],
                               "SK_ID_CURR long, CODE_GENDER string, DAYS_CREDIT_ENDDATE double, AMT_CREDIT_SUM double")
    app = cleaning.sentinel_to_null(df.select("SK_ID_CURR", "CODE_GENDER"), {"CODE_GENDER": "XNA"})
    assert rows(app, "SK_ID_CURR", "CODE_GENDER") == [(1, "xna"), (2, None)]
    b = cleaning.below_to_null(df, {"DAYS_CREDIT_ENDDATE": -40000})
    assert rows(b, "SK_ID_CURR", "DAYS_CREDIT_ENDDATE", "AMT_CREDIT_SUM") == [(1, -40000.0, None), (2, None, 5.0)]
    filled = cleaning.fill_missing(df.select("CODE_GENDER", F.lit(None).cast("int").alias("n")), 0)
    assert filled.schema["n"].dataType.simpleString() == "int"


def test_relational_helpers(spark):
    from riskframe.operators import relational

    df = spark.createDataFrame([(1, -3.0, "a", 10), (1, None, None, 11), (1, -1.0, "b", 12), (2, -9.0, None, 20)],
                               "k long, d double, c string, p long")
    latest = dict(rows(relational.last_non_null(df, "k", "c", ["d"], ["p"]), "k", "c"))
    assert latest == {1: "b", 2: None}
    counted = rows(relational.attach_group_count(df, "k", "c", "n"), "k", "p", "n")
    assert counted == [(1, 10, 2), (1, 11, 2), (1, 12, 2), (2, 20, 0)]
    trailing = rows(relational.trailing_aggregate(df, "k", "d", 3, ["p"]), "k", "rows", "p_sum")
    assert trailing == [(1, 2, 22), (2, None, None)]
    assert relational.prefix_columns(df, "x_", keep=("k",)).columns == ["k", "x_d", "x_c", "x_p"]
    top = relational.rows_at_global_max(df.where("d is not null"), "d")
    assert rows(top, "p") == [(12,)]


def test_running_totals_keep_null_groups(spark):
    df = spark.createDataFrame([(None, 1.0, 1), (None, 2.0, 2), ("a", 1.0, 5)], "g string, x double, v long")
    out = sorted((r["g"] or "", r["x"], r["cum_v"]) for r in running_totals(df, "x", ["v"], group_cols=["g"]).collect())
    assert out == [("", 1.0, 1), ("", 2.0, 3), ("a", 1.0, 5)]
