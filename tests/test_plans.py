"""Plan properties: results do not depend on partitioning; no row-at-a-time Python in the plans."""


import math

import pytest

from riskframe.operators import features
from riskframe.plans import credit, external_score, scorecard
from riskframe.plans.credit import crafted_features
from riskframe.sources.tables import load_credit_tables
from tests.compare import assert_same_rows


class _Rows:
    """Wraps collected rows as a relation-like object for assert_same_rows."""

    def __init__(self, df):
        self._pdf = df.toPandas()

    def df(self):
        return self._pdf


def test_crafted_features_ignore_partitioning(spark, odd_dir):
    tables = load_credit_tables(spark, odd_dir)
    base = crafted_features(tables)
    shuffled = {name: df.repartition(7, "SK_ID_CURR" if "SK_ID_CURR" in df.columns else df.columns[0])
                for name, df in tables.items()}
    assert_same_rows(crafted_features(shuffled), _Rows(base))


def test_card_differences_ignore_partitioning(spark, odd_dir):
    cards = load_credit_tables(spark, odd_dir, ("credit_card_balance",))["credit_card_balance"]
    a = features.card_balance_monthly_diff(cards)
    b = features.card_balance_monthly_diff(cards.repartition(5))
    assert_same_rows(b, _Rows(a))


@pytest.mark.parametrize("job", [credit.applicant_crafted_features, credit.coverage_report, credit.describe_application,
                                 external_score.roc_curve, scorecard.application_information_value,
                                 credit.credit_column_profile])
def test_no_row_at_a_time_python(spark, sf_dir, job):
    plan = job(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    assert "BatchEvalPython" not in plan and "ArrowEvalPython" not in plan


def test_no_window_keyed_by_applicant(spark, sf_dir):
    import re

    plan = credit.applicant_crafted_features(spark, sf_dir)._jdf.queryExecution().executedPlan().toString()
    plan += crafted_features(load_credit_tables(spark, sf_dir))._jdf.queryExecution().executedPlan().toString()
    windows = re.findall(r"Window \[.*?\], \[(.*?)\], \[", plan)
    assert windows, "expected the ordered balance difference to use windows"
    for partition_spec in windows:
        assert not re.search(r"\bSK_ID_CURR#", partition_spec), partition_spec


def test_feature_table_holds_category_shares(spark, sf_dir):
    table = credit.applicant_feature_table(spark, sf_dir)
    shares = credit.history_shares(spark, sf_dir).where(
        "table_name = 'bureau' and column_name = 'CREDIT_TYPE' and category is not null").collect()
    columns = {f"b_CREDIT_TYPE_{r['category']}" for r in shares}
    assert len(columns) > 2 and columns <= set(table.columns)
    rows = {r["SK_ID_CURR"]: r for r in table.select("SK_ID_CURR", *[f"`{c}`" for c in columns]).collect()}
    assert len(rows) == table.count()
    for r in shares:
        assert math.isclose(rows[r["SK_ID_CURR"]][f"b_CREDIT_TYPE_{r['category']}"], r["share"])
