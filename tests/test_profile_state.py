"""Merged column profiles against the same figures computed from all rows at once."""

import math
import random
import statistics

import pytest

from riskframe.plans.profiles import refresh_profile
from riskframe.session import work_path
from riskframe.sources.tables import load_credit_tables

SCHEMA = "amount double, days int, `odd name.` string, empty double"


def profile_in_batches(spark, batches):
    saved = None
    for rows in batches:
        path = work_path(spark, "profile")
        report = refresh_profile(spark, {"t": spark.createDataFrame(rows, SCHEMA)}, path, saved)
        saved = path
    return {r["column_name"]: r for r in report.collect()}


@pytest.mark.parametrize("cuts", [(), (0, 1), (2500, 2500, 2999)])
def test_batches_add_up(spark, cuts):
    rng = random.Random(5)
    rows = [(rng.choice([None, rng.gauss(1e6, 3.0)]), rng.randrange(50), rng.choice(["", "a", "A", "a ", None]), None) for _ in range(3000)]
    ends = [0, *cuts, len(rows)]
    got = profile_in_batches(spark, [rows[a:b] for a, b in zip(ends, ends[1:])])
    assert set(got) == {"amount", "days", "odd name.", "empty"} and all(r["rows"] == 3000 for r in got.values())
    for i, name in enumerate(["amount", "days"]):
        values = [r[i] for r in rows if r[i] is not None]
        r = got[name]
        assert (r["missing"], r["min"], r["max"]) == (3000 - len(values), min(values), max(values))
        assert math.isclose(r["mean"], statistics.fmean(values), rel_tol=1e-12)
        assert math.isclose(r["std"], statistics.stdev(values), rel_tol=1e-8)
        assert r["approx_median"] in values
        assert sum(v < r["approx_median"] for v in values) <= 0.51 * len(values)
        assert sum(v > r["approx_median"] for v in values) <= 0.51 * len(values)
        assert abs(r["approx_distinct"] - len(set(values))) <= 0.05 * len(set(values))
    assert got["odd name."]["approx_distinct"] == 4 and got["odd name."]["mean"] is None
    assert got["empty"]["missing"] == 3000 and got["empty"]["approx_distinct"] == 0 and got["empty"]["approx_median"] is None


def test_single_value_has_no_deviation(spark):
    got = profile_in_batches(spark, [[(2.5, None, None, None)], []])
    assert (got["amount"]["mean"], got["amount"]["std"], got["amount"]["approx_median"]) == (2.5, None, 2.5)
    assert got["days"]["mean"] is None


def test_tables_without_new_rows_keep_their_profile(spark, odd_dir):
    tables = load_credit_tables(spark, odd_dir, ("bureau", "bureau_balance"))
    first, second = work_path(spark, "profile"), work_path(spark, "profile")
    before = refresh_profile(spark, tables, first).where("table_name = 'bureau'").drop("mean", "std").collect()
    after = refresh_profile(spark, {"bureau_balance": tables["bureau_balance"]}, second, first)
    assert sorted(after.where("table_name = 'bureau'").drop("mean", "std").collect()) == sorted(before) and len(before) > 10
    grown = after.where("table_name = 'bureau_balance'").first()
    assert grown["rows"] == 2 * tables["bureau_balance"].count()
