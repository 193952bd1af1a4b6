"""Each job against its independent DuckDB statement, on the sf0.01 and odd tables."""

import pytest

from riskframe.plans import credit, external_score, modelling, scorecard
from tests.compare import assert_same_rows
from tests.conftest import duck_for

CASES = [
    (credit.clean_application_table, credit.CLEAN_APPLICATION_SQL),
    (credit.clean_bureau_table, credit.CLEAN_BUREAU_SQL),
    (credit.clean_credit_card_table, credit.CLEAN_CREDIT_CARD_SQL),
    (credit.clean_previous_application_table, credit.CLEAN_PREVIOUS_APPLICATION_SQL),
    (credit.clean_installments_filled, credit.CLEAN_HISTORY_FILL_SQL),
    (credit.cleaning_audit, credit.CLEANING_AUDIT_SQL),
    (credit.application_ratio_features, credit.APPLICATION_RATIOS_SQL),
    (credit.application_renewal, credit.APPLICATION_RENEWAL_SQL),
    (credit.bureau_loan_features, credit.BUREAU_FEATURES_SQL),
    (credit.bureau_extended, credit.BUREAU_EXTENDED_SQL),
    (credit.bureau_balance_levels, credit.BUREAU_BALANCE_FEATURES_SQL),
    (credit.previous_application_summary, credit.PREVIOUS_APPLICATION_FEATURES_SQL),
    (credit.card_monthly_diff, credit.CARD_BALANCE_MONTHLY_DIFF_SQL),
    (credit.card_features, credit.CREDIT_CARD_FEATURES_SQL),
    (credit.pos_features, credit.POS_CASH_FEATURES_SQL),
    (credit.installment_summary, credit.INSTALLMENT_FEATURES_SQL),
    (credit.installment_dpd, credit.INSTALLMENT_DPD_SQL),
    (credit.latest_month_pos, credit.LATEST_MONTH_POS_SQL),
    (credit.instalments_settled, credit.INSTALMENTS_SETTLED_SQL),
    (credit.credit_types_per_applicant, credit.COUNT_DISTINCT_CREDIT_TYPES_SQL),
    (credit.bureau_rollup, credit.BUREAU_ROLLUP_SQL),
    (credit.installment_rollup, credit.INSTALLMENT_ROLLUP_SQL),
    (credit.previous_application_rollup, credit.PREVIOUS_APPLICATION_ROLLUP_SQL),
    (credit.pos_cash_rollup, credit.POS_CASH_ROLLUP_SQL),
    (credit.credit_card_rollup, credit.CREDIT_CARD_ROLLUP_SQL),
    (credit.applicant_crafted_features, credit.APPLICANT_CRAFTED_FEATURES_SQL),
    (credit.target_stats, credit.TARGET_STATS_SQL),
    (credit.coverage_report, credit.COVERAGE_REPORT_SQL),
    (credit.table_overview, credit.TABLE_OVERVIEW_SQL),
    (credit.describe_application, credit.DESCRIBE_APPLICATION_SQL),
    (credit.credit_amount_histogram, credit.HISTOGRAM_SQL),
    (credit.channel_value_counts, credit.VALUE_COUNTS_CHANNEL_SQL),
    (credit.previous_application_categories, credit.DISTINCT_CATEGORIES_SQL),
    (credit.application_profile_basic, credit.COLUMN_PROFILE_BASIC_SQL),
    (credit.encode_binary_application, credit.ENCODE_BINARY_APPLICATION_SQL),
    (credit.one_hot_application, credit.ONE_HOT_APPLICATION_SQL),
    (external_score.classification_metrics, external_score.CLASSIFICATION_METRICS_SQL),
    (external_score.roc_curve, external_score.ROC_CURVE_SQL),
    (external_score.auc_score, external_score.AUC_SCORE_SQL),
    (external_score.ks_statistic, external_score.KS_STATISTIC_SQL),
    (external_score.ks_curve, external_score.KS_CURVE_SQL),
    (external_score.lift_curve, external_score.LIFT_CURVE_SQL),
    (modelling.train_test_split, modelling.TRAIN_TEST_SPLIT_SQL),
    (modelling.stratified_folds, modelling.STRATIFIED_FOLDS_SQL),
    (scorecard.application_information_value, scorecard.INFORMATION_VALUE_SQL),
    (scorecard.top_bottom_iv, scorecard.TOP_BOTTOM_IV_SQL),
    (scorecard.drop_sparse_columns, scorecard.DROP_SPARSE_COLUMNS_SQL),
    (scorecard.drop_low_iv, scorecard.DROP_LOW_IV_SQL),
    (scorecard.woe_table, scorecard.WOE_TABLE_SQL),
    (scorecard.woe_transform, scorecard.WOE_TRANSFORM_SQL),
]


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
@pytest.mark.parametrize("job,sql", CASES, ids=[c[0].__name__ for c in CASES])
def test_matches_check_sql(spark, job, sql, folder):
    import os

    from tests.conftest import data_root

    path = os.path.join(data_root(), folder)
    assert_same_rows(job(spark, path), duck_for(path).sql(sql))
