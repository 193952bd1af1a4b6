"""Credit-table jobs: cleaning, features, rollups, the feature table and profiles.

Every public function takes ``(spark, data_dir)``: ``data_dir`` holds one
Parquet table per credit table (``application.parquet``, ``bureau.parquet``,
...).  Results are lazy DataFrames.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import cleaning, encoding, features, profiling, rollups, settlement
from riskframe.session import work_path
from riskframe.sources.stages import save_stage
from riskframe.sources.tables import CREDIT_TABLES, HISTORY_TABLES, KEY, LABEL, load_credit_tables, read_table


def _t(spark, data_dir, name):
    return read_table(spark, data_dir, name)


# --- cleaning -----------------------------------------------------------------

def clean_application_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_application(_t(spark, data_dir, "application"))


def clean_bureau_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_bureau(_t(spark, data_dir, "bureau"))


def clean_credit_card_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_credit_card(_t(spark, data_dir, "credit_card_balance"))


def clean_previous_application_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return cleaning.clean_previous_application(_t(spark, data_dir, "previous_application"))


def clean_installments_filled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instalment payments with the optional fill on: every missing value becomes 0."""
    return cleaning.clean_history(_t(spark, data_dir, "installment_payments"), fill_missing=True, fill_value=0)


def cleaning_audit(spark: SparkSession, data_dir: str) -> DataFrame:
    """Rule matches before and after cleaning for the four cleaned tables."""
    rules = cleaning.audit_rules()
    out = None
    for name in ("application", "bureau", "credit_card_balance", "previous_application"):
        raw = _t(spark, data_dir, name)
        part = cleaning.audit_cleaning(raw, cleaning.CLEANERS[name](raw), name, rules)
        out = part if out is None else out.unionByName(part)
    return out


# --- features -----------------------------------------------------------------

def application_ratio_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.application_ratios(clean_application_table(spark, data_dir))


def application_renewal(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.application_renewal_features(_t(spark, data_dir, "application"))


def bureau_loan_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.bureau_features(_t(spark, data_dir, "bureau"), period=30)


def bureau_extended(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.bureau_extended_features(_t(spark, data_dir, "bureau"))


def bureau_balance_levels(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.bureau_balance_features(_t(spark, data_dir, "bureau_balance"), period=2)


def applicant_loan_delinquency(spark: SparkSession, data_dir: str) -> DataFrame:
    """Recent delinquency of external loans, summed over each applicant's loans."""
    return features.applicant_delinquency(_t(spark, data_dir, "application"), _t(spark, data_dir, "bureau"),
                                          bureau_balance_levels(spark, data_dir))


def history_shares(spark: SparkSession, data_dir: str) -> DataFrame:
    """Share of each category among an applicant's history rows, for all text columns."""
    histories = {t: _t(spark, data_dir, t) for t in
                 ("bureau", "previous_application", "credit_card_balance", "pos_cash_balance")}
    return features.category_shares(_t(spark, data_dir, "application"), histories)


def dominant_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    """Columns of all credit tables in which one value fills almost every row."""
    return profiling.dominant_columns({t: _t(spark, data_dir, t) for t in CREDIT_TABLES}, 0.99)


def previous_application_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.previous_application_features(_t(spark, data_dir, "previous_application"))


def card_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.credit_card_features(clean_credit_card_table(spark, data_dir))


def card_monthly_diff(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.card_balance_monthly_diff(_t(spark, data_dir, "credit_card_balance"))


def pos_features(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.pos_cash_features(_t(spark, data_dir, "pos_cash_balance"), period=12)


def latest_month_pos(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.latest_month_rows(_t(spark, data_dir, "pos_cash_balance"))


def installment_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.installment_features(_t(spark, data_dir, "installment_payments"), period=30)


def installment_dpd(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.installment_days_past_due(_t(spark, data_dir, "installment_payments"))


def instalments_settled(spark: SparkSession, data_dir: str) -> DataFrame:
    """Instalments paid in several parts put together: settled when, how late, and what is unpaid."""
    return settlement.installment_settlement(_t(spark, data_dir, "installment_payments"))


def credit_types_per_applicant(spark: SparkSession, data_dir: str) -> DataFrame:
    return features.count_distinct_credit_types(_t(spark, data_dir, "bureau"))


# --- rollups ------------------------------------------------------------------

def bureau_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.mean_rollup(clean_bureau_table(spark, data_dir), "b_", "b_buro_count")


def installment_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.mean_rollup(installment_dpd(spark, data_dir), "i_", "i_SK_ID_PREV")


def previous_application_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.mean_rollup(clean_previous_application_table(spark, data_dir), "p_", "p_SK_ID_PREV")


def pos_cash_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.mean_rollup(_t(spark, data_dir, "pos_cash_balance"), "", "SK_ID_PREV")


def credit_card_rollup(spark: SparkSession, data_dir: str) -> DataFrame:
    return rollups.mean_rollup(clean_credit_card_table(spark, data_dir), "cc_bal_", "cc_bal_SK_ID_PREV")


# --- per-applicant tables -------------------------------------------------------

CRAFTED_COLUMNS = (
    "DAYS_EMPLOYED_PERC", "INCOME_CREDIT_PERC", "INCOME_PER_PERSON", "ANNUITY_INCOME_PERC", "PAYMENT_RATE",
    "id_renewal_days_delay", "last_30_CNT_CREDIT_PROLONG_sum",
    "credit_card_total_installments", "credit_card_number_of_loans", "credit_card_installments_per_loan",
    "credit_card_drawings_atm", "credit_card_drawings_total", "credit_card_cash_card_ratio",
    "credit_card_monthly_diff",
    "pos_cash_paid_late_12_cnt", "SK_DPD_12_sum", "pos_cash_paid_late_last_cnt", "SK_DPD_last_sum",
    "installment_paid_late_30_sum", "installment_paid_over_30_sum", "installment_paid_late_30_cnt",
    "installment_paid_over_30_cnt",
)


def crafted_features(tables: dict[str, DataFrame]) -> DataFrame:
    """One row per applicant: label, ratios, renewal delay and the crafted history features.

    Each history table is aggregated to one row per applicant first, then
    left-joined on the key; the aggregates come out hash-partitioned on the
    key, so the joins add no further shuffle of history rows.
    """
    app = cleaning.clean_application(tables["application"])
    ratios = features.application_ratios(app)
    renewal = features.application_renewal_features(app).select(KEY, "id_renewal_days_delay")
    bureau = features.bureau_features(tables["bureau"], 30).select(KEY, "last_30_CNT_CREDIT_PROLONG_sum")
    cards = features.credit_card_features(cleaning.clean_credit_card(tables["credit_card_balance"]))
    pos = features.pos_cash_features(tables["pos_cash_balance"], 12)
    inst = features.installment_features(tables["installment_payments"], 30)
    out = app.select(KEY, LABEL).join(ratios, KEY, "left")
    for block in (renewal, bureau, cards, pos, inst):
        out = out.join(block, KEY, "left")
    return out.select(KEY, LABEL, *CRAFTED_COLUMNS)


def save_crafted_features(spark: SparkSession, data_dir: str, path: str | None = None) -> str:
    """Write the crafted feature table as a typed checkpoint for the selection and model jobs."""
    path = path or work_path(spark, "crafted_features")
    return save_stage(crafted_features(load_credit_tables(spark, data_dir)), path)


def applicant_crafted_features(spark: SparkSession, data_dir: str) -> DataFrame:
    """The crafted feature table, saved as a typed stage and read back from it."""
    return spark.read.parquet(save_crafted_features(spark, data_dir))


def encoded_history(df: DataFrame) -> DataFrame:
    return encoding.encode_table(df)[0]


def feature_table(tables: dict[str, DataFrame]) -> DataFrame:
    """The wide per-applicant table: encoded applicant columns, ratios and renewal
    timing, mean rollups of every history table, and the crafted features.

    Histories are encoded before they are rolled up, so the mean of a category's
    indicator is its share among the applicant's rows.  Each history is aggregated
    once, for its means and its crafted features together.
    """
    app = cleaning.clean_application(tables["application"])
    encoded, _, _ = encoding.encode_table(app)
    renewal = features.application_renewal_features(app).drop("income_per_person")
    ratios = features.application_ratios(app)
    bureau = encoded_history(cleaning.clean_bureau(tables["bureau"]))
    cards = encoded_history(cleaning.clean_credit_card(tables["credit_card_balance"]))
    pos = encoded_history(tables["pos_cash_balance"])
    prev = encoded_history(features.refused(cleaning.clean_previous_application(tables["previous_application"]), "_refused"))
    inst = features.installment_days_past_due(tables["installment_payments"])
    blocks = [
        ratios,
        renewal,
        rollups.mean_rollup(bureau, "b_", "b_buro_count", extra=[features.recent_prolongations(30)]),
        features.credit_card_features(cards, rollups.two_step_means(cards, "cc_bal_", "cc_bal_SK_ID_PREV")),
        features.pos_cash_features(pos, 12, rollups.two_step_means(pos, "pos_", "pos_SK_ID_PREV")),
        rollups.mean_rollup(inst, "i_", "i_SK_ID_PREV", extra=features.recent_payments(30)),
        rollups.mean_rollup(prev, "p_", "p_SK_ID_PREV", exclude=["_refused"], extra=[
            F.avg("_refused").alias("previous_application_fraction_of_refused_applications")]),
    ]
    out = encoded
    for block in blocks:
        out = out.join(block, KEY, "left")
    return out


def applicant_feature_table(spark: SparkSession, data_dir: str) -> DataFrame:
    return feature_table(load_credit_tables(spark, data_dir))


def preprocess_tables(spark: SparkSession, data_dir: str, out_dir: str | None = None) -> DataFrame:
    """Clean and encode each credit table and save it as an all-numeric Parquet table.

    Returns one row per table: where it was written, its row count and its
    column count after encoding.
    """
    out_dir = out_dir or work_path(spark, "preprocessed")
    rows = []
    for name in CREDIT_TABLES:
        cleaned = cleaning.CLEANERS[name](_t(spark, data_dir, name))
        encoded, _, _ = encoding.encode_table(cleaned)
        path = f"{out_dir}/{name}"
        save_stage(encoded, path)
        rows.append((name, path, len(encoded.columns)))
    summary = None
    for name, path, ncols in rows:
        part = spark.read.parquet(path).agg(F.count(F.lit(1)).cast("bigint").alias("rows")).select(
            F.lit(name).alias("table_name"), F.lit(path).alias("path"), "rows", F.lit(ncols).alias("columns"))
        summary = part if summary is None else summary.unionByName(part)
    return summary


# --- encoding views -------------------------------------------------------------

def encode_binary_application(spark: SparkSession, data_dir: str) -> DataFrame:
    app = clean_application_table(spark, data_dir)
    return encoding.binary_codes_long(app, encoding.fit_binary_codes(app), KEY)


def one_hot_application(spark: SparkSession, data_dir: str) -> DataFrame:
    app = clean_application_table(spark, data_dir)
    codes = encoding.fit_binary_codes(app)
    rest = [c for c in encoding._text_cols(app) if c not in codes]
    return encoding.one_hot_long(app, encoding.fit_one_hot(app, rest), KEY)


# --- profiles -------------------------------------------------------------------

def target_stats(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.target_stats(_t(spark, data_dir, "application"))


def coverage_report(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.coverage(load_credit_tables(spark, data_dir))


def table_overview(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.table_overview(load_credit_tables(spark, data_dir))


def describe_application(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.describe(_t(spark, data_dir, "application"))


def credit_amount_histogram(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.histogram(_t(spark, data_dir, "application"), "AMT_CREDIT", 10)


def application_profile_basic(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_profile_basic(_t(spark, data_dir, "application"))


def credit_column_profile(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.column_profile(load_credit_tables(spark, data_dir))


def channel_value_counts(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.value_counts(_t(spark, data_dir, "previous_application"), "CHANNEL_TYPE")


def previous_application_categories(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.distinct_categories(_t(spark, data_dir, "previous_application"))


def approx_distinct_applicants(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_distinct_applicants(load_credit_tables(spark, data_dir, HISTORY_TABLES))


def approx_quantiles_application(spark: SparkSession, data_dir: str) -> DataFrame:
    return profiling.approx_quantiles(_t(spark, data_dir, "application"))


# --- check SQL (DuckDB, tables registered as views under their names) ------------
# Each constant restates one query's result independently of the Spark code; tests
# compare the two.  NaN is turned into NULL first, as the jobs do on entry.

def nan_free(table: str) -> str:
    """``SELECT`` of a table with NaN replaced by NULL in every floating column."""
    from riskframe.sources.tables import schema_columns

    floating = [c for c, t in schema_columns(table) if t == "double"]
    if not floating:
        return f"SELECT * FROM {table}"
    return f"SELECT * REPLACE ({', '.join(f'CASE WHEN isnan({c}) THEN NULL ELSE {c} END AS {c}' for c in floating)}) FROM {table}"


INSTALMENTS_SETTLED_SQL = f"""
WITH p AS (SELECT *, concat_ws('|', SK_ID_PREV, SK_ID_CURR, coalesce(NUM_INSTALMENT_VERSION::text, '-'), coalesce(NUM_INSTALMENT_NUMBER::text, '-'),
             coalesce(DAYS_INSTALMENT::text, '-'), coalesce(AMT_INSTALMENT::text, '-')) AS k FROM ({nan_free('installment_payments')})),
days AS (SELECT DISTINCT k, DAYS_ENTRY_PAYMENT AS day, AMT_INSTALMENT AS due FROM p WHERE DAYS_ENTRY_PAYMENT IS NOT NULL),
reached AS (SELECT k, day FROM days JOIN p USING (k) WHERE DAYS_ENTRY_PAYMENT <= day
            GROUP BY k, day, due HAVING sum(coalesce(AMT_PAYMENT, 0)) >= due - 0.005),
settled AS (SELECT k, min(day) AS settled_day FROM reached GROUP BY k),
paid AS (SELECT k, SK_ID_PREV, SK_ID_CURR, NUM_INSTALMENT_VERSION, NUM_INSTALMENT_NUMBER, DAYS_INSTALMENT, AMT_INSTALMENT,
           sum(coalesce(AMT_PAYMENT, 0)) AS paid FROM p GROUP BY ALL)
SELECT * EXCLUDE (k), settled_day - DAYS_INSTALMENT AS days_late,
  CASE WHEN AMT_INSTALMENT - paid < 0.005 THEN 0 ELSE AMT_INSTALMENT - paid END AS unpaid
FROM paid LEFT JOIN settled USING (k)
"""

CLEAN_APPLICATION_SQL = f"""
WITH a AS ({nan_free('application')})
SELECT * REPLACE (nullif(CODE_GENDER, 'XNA') AS CODE_GENDER, nullif(ORGANIZATION_TYPE, 'XNA') AS ORGANIZATION_TYPE,
                  nullif(NAME_FAMILY_STATUS, 'Unknown') AS NAME_FAMILY_STATUS,
                  nullif(DAYS_EMPLOYED, 365243) AS DAYS_EMPLOYED,
                  nullif(DAYS_LAST_PHONE_CHANGE, 0) AS DAYS_LAST_PHONE_CHANGE)
FROM a
"""

CLEAN_BUREAU_SQL = f"""
WITH b AS ({nan_free('bureau')})
SELECT * REPLACE (
  CASE WHEN DAYS_CREDIT_ENDDATE >= -40000 THEN DAYS_CREDIT_ENDDATE END AS DAYS_CREDIT_ENDDATE,
  CASE WHEN DAYS_CREDIT_UPDATE >= -40000 THEN DAYS_CREDIT_UPDATE END AS DAYS_CREDIT_UPDATE,
  CASE WHEN DAYS_ENDDATE_FACT >= -40000 THEN DAYS_ENDDATE_FACT END AS DAYS_ENDDATE_FACT,
  coalesce(AMT_CREDIT_SUM, 0) AS AMT_CREDIT_SUM, coalesce(AMT_CREDIT_SUM_DEBT, 0) AS AMT_CREDIT_SUM_DEBT,
  coalesce(AMT_CREDIT_SUM_OVERDUE, 0) AS AMT_CREDIT_SUM_OVERDUE, coalesce(CNT_CREDIT_PROLONG, 0) AS CNT_CREDIT_PROLONG)
FROM b
"""

CLEAN_CREDIT_CARD_SQL = f"""
WITH c AS ({nan_free('credit_card_balance')})
SELECT * REPLACE (
  CASE WHEN AMT_DRAWINGS_ATM_CURRENT >= 0 THEN AMT_DRAWINGS_ATM_CURRENT END AS AMT_DRAWINGS_ATM_CURRENT,
  CASE WHEN AMT_DRAWINGS_CURRENT >= 0 THEN AMT_DRAWINGS_CURRENT END AS AMT_DRAWINGS_CURRENT)
FROM c
"""

CLEAN_PREVIOUS_APPLICATION_SQL = f"""
WITH p AS ({nan_free('previous_application')})
SELECT * REPLACE (nullif(DAYS_FIRST_DRAWING, 365243) AS DAYS_FIRST_DRAWING, nullif(DAYS_FIRST_DUE, 365243) AS DAYS_FIRST_DUE,
  nullif(DAYS_LAST_DUE_1ST_VERSION, 365243) AS DAYS_LAST_DUE_1ST_VERSION, nullif(DAYS_LAST_DUE, 365243) AS DAYS_LAST_DUE,
  nullif(DAYS_TERMINATION, 365243) AS DAYS_TERMINATION)
FROM p
"""

CLEAN_HISTORY_FILL_SQL = f"""
WITH i AS ({nan_free('installment_payments')})
SELECT coalesce(SK_ID_PREV, 0) AS SK_ID_PREV, coalesce(SK_ID_CURR, 0) AS SK_ID_CURR,
  coalesce(NUM_INSTALMENT_VERSION, 0) AS NUM_INSTALMENT_VERSION, coalesce(NUM_INSTALMENT_NUMBER, 0) AS NUM_INSTALMENT_NUMBER,
  coalesce(DAYS_INSTALMENT, 0) AS DAYS_INSTALMENT, coalesce(DAYS_ENTRY_PAYMENT, 0) AS DAYS_ENTRY_PAYMENT,
  coalesce(AMT_INSTALMENT, 0) AS AMT_INSTALMENT, coalesce(AMT_PAYMENT, 0) AS AMT_PAYMENT
FROM i
"""

APPLICATION_RATIOS_SQL = f"""
WITH a AS ({CLEAN_APPLICATION_SQL})
SELECT SK_ID_CURR, DAYS_EMPLOYED / nullif(DAYS_BIRTH, 0) AS DAYS_EMPLOYED_PERC,
  AMT_INCOME_TOTAL / nullif(AMT_CREDIT, 0) AS INCOME_CREDIT_PERC,
  AMT_INCOME_TOTAL / nullif(CNT_FAM_MEMBERS, 0) AS INCOME_PER_PERSON,
  AMT_ANNUITY / nullif(AMT_INCOME_TOTAL, 0) AS ANNUITY_INCOME_PERC,
  AMT_ANNUITY / nullif(AMT_CREDIT, 0) AS PAYMENT_RATE
FROM a
"""

APPLICATION_RENEWAL_SQL = f"""
WITH a AS ({nan_free('application')}),
x AS (SELECT SK_ID_CURR, DAYS_ID_PUBLISH - DAYS_BIRTH AS x, AMT_INCOME_TOTAL, CNT_FAM_MEMBERS FROM a),
i AS (SELECT *, CASE WHEN x > 16470 THEN 16470.0 WHEN x > 9150 THEN 9150.0 WHEN x > 7320 THEN 7320.0
                     WHEN x > 0 THEN 0.0 END::DOUBLE AS issue FROM x)
SELECT SK_ID_CURR, x AS id_renewal_days, issue AS id_renewal_days_issue,
  CASE WHEN issue IS NULL THEN NULL WHEN issue <= 7320 THEN -1.0 ELSE x - issue END AS id_renewal_days_delay,
  AMT_INCOME_TOTAL / nullif(CNT_FAM_MEMBERS, 0) AS income_per_person
FROM i
"""

BUREAU_FEATURES_SQL = f"""
WITH b AS ({nan_free('bureau')})
SELECT SK_ID_CURR, count(DAYS_CREDIT) AS bureau_number_of_past_loans,
  coalesce(sum(AMT_CREDIT_SUM_DEBT), 0) AS bureau_total_customer_debt,
  coalesce(sum(AMT_CREDIT_SUM), 0) AS bureau_total_customer_credit,
  sum(CASE WHEN DAYS_CREDIT >= -30 THEN coalesce(CNT_CREDIT_PROLONG, 0) END)::DOUBLE AS last_30_CNT_CREDIT_PROLONG_sum
FROM b GROUP BY SK_ID_CURR
"""

BUREAU_EXTENDED_SQL = f"""
WITH b AS ({nan_free('bureau')}),
g AS (SELECT SK_ID_CURR, coalesce(sum(AMT_CREDIT_SUM_DEBT), 0) AS debt, coalesce(sum(AMT_CREDIT_SUM), 0) AS credit,
        count(DAYS_CREDIT) AS loans, count(DISTINCT CREDIT_TYPE) AS types FROM b GROUP BY SK_ID_CURR)
SELECT SK_ID_CURR, debt / nullif(credit, 0) AS bureau_debt_credit_ratio,
  loans::DOUBLE / nullif(types, 0) AS bureau_average_of_past_loans_per_type
FROM g
"""

BUREAU_BALANCE_FEATURES_SQL = """
SELECT SK_ID_BUREAU,
  sum(CASE WHEN MONTHS_BALANCE >= -2 THEN coalesce(CASE WHEN STATUS IN ('X', 'C') THEN 0 ELSE TRY_CAST(STATUS AS INTEGER) END, 0) END)::BIGINT
    AS last_2_bureau_balance_dpd_level_sum
FROM bureau_balance GROUP BY SK_ID_BUREAU
"""

PREVIOUS_APPLICATION_FEATURES_SQL = f"""
WITH p AS ({nan_free('previous_application')}),
ranked AS (SELECT SK_ID_CURR, CHANNEL_TYPE, row_number() OVER (PARTITION BY SK_ID_CURR
             ORDER BY (DAYS_DECISION IS NULL) DESC, DAYS_DECISION DESC, SK_ID_PREV DESC) AS rn
           FROM p WHERE CHANNEL_TYPE IS NOT NULL),
share AS (SELECT SK_ID_CURR, avg(CASE WHEN NAME_CONTRACT_STATUS = 'Refused' THEN 1.0 ELSE 0.0 END) AS refused
          FROM p GROUP BY SK_ID_CURR)
SELECT s.SK_ID_CURR, r.CHANNEL_TYPE AS previous_application_channel_type,
  s.refused AS previous_application_fraction_of_refused_applications
FROM share s LEFT JOIN ranked r ON r.SK_ID_CURR = s.SK_ID_CURR AND r.rn = 1
"""

CARD_BALANCE_MONTHLY_DIFF_SQL = f"""
WITH c AS ({nan_free('credit_card_balance')})
SELECT SK_ID_PREV, SK_ID_CURR, MONTHS_BALANCE, AMT_BALANCE,
  AMT_BALANCE - lag(AMT_BALANCE) OVER (PARTITION BY SK_ID_CURR
     ORDER BY MONTHS_BALANCE NULLS FIRST, SK_ID_PREV NULLS FIRST, AMT_BALANCE NULLS FIRST) AS balance_diff
FROM c
"""

CREDIT_CARD_FEATURES_SQL = f"""
WITH c AS ({CLEAN_CREDIT_CARD_SQL}),
d AS (SELECT *, AMT_BALANCE - lag(AMT_BALANCE) OVER (PARTITION BY SK_ID_CURR
        ORDER BY MONTHS_BALANCE NULLS FIRST, SK_ID_PREV NULLS FIRST, AMT_BALANCE NULLS FIRST) AS diff FROM c),
per_card AS (SELECT SK_ID_CURR, SK_ID_PREV, max(CNT_INSTALMENT_MATURE_CUM) AS m FROM c GROUP BY 1, 2),
cards AS (SELECT SK_ID_CURR, coalesce(sum(m), 0) AS total, count(*) AS loans FROM per_card GROUP BY 1),
amounts AS (SELECT SK_ID_CURR, coalesce(sum(AMT_DRAWINGS_ATM_CURRENT), 0) AS atm,
              coalesce(sum(AMT_DRAWINGS_CURRENT), 0) AS draw, avg(diff) AS md FROM d GROUP BY 1)
SELECT k.SK_ID_CURR, k.total AS credit_card_total_installments, k.loans AS credit_card_number_of_loans,
  k.total / nullif(k.loans, 0) AS credit_card_installments_per_loan,
  a.atm AS credit_card_drawings_atm, a.draw AS credit_card_drawings_total,
  a.atm / nullif(a.draw, 0) AS credit_card_cash_card_ratio, a.md AS credit_card_monthly_diff
FROM cards k JOIN amounts a ON a.SK_ID_CURR = k.SK_ID_CURR
"""

POS_CASH_FEATURES_SQL = """
WITH latest AS (SELECT DISTINCT SK_ID_PREV FROM pos_cash_balance
                WHERE MONTHS_BALANCE = (SELECT max(MONTHS_BALANCE) FROM pos_cash_balance)),
p AS (SELECT p.*, l.SK_ID_PREV IS NOT NULL AS is_latest FROM pos_cash_balance p
      LEFT JOIN latest l ON l.SK_ID_PREV = p.SK_ID_PREV)
SELECT SK_ID_CURR,
  CASE WHEN count(*) FILTER (WHERE MONTHS_BALANCE >= -12) > 0
       THEN count(*) FILTER (WHERE MONTHS_BALANCE >= -12 AND SK_DPD > 0) END::BIGINT AS pos_cash_paid_late_12_cnt,
  sum(CASE WHEN MONTHS_BALANCE >= -12 THEN coalesce(SK_DPD, 0) END)::BIGINT AS SK_DPD_12_sum,
  CASE WHEN count(*) FILTER (WHERE is_latest) > 0
       THEN count(*) FILTER (WHERE is_latest AND SK_DPD > 0) END::BIGINT AS pos_cash_paid_late_last_cnt,
  sum(CASE WHEN is_latest THEN coalesce(SK_DPD, 0) END)::BIGINT AS SK_DPD_last_sum
FROM p GROUP BY SK_ID_CURR
"""

INSTALLMENT_FEATURES_SQL = f"""
WITH i AS ({nan_free('installment_payments')})
SELECT SK_ID_CURR,
  CASE WHEN count(*) FILTER (WHERE DAYS_INSTALMENT > -30) > 0 THEN
    coalesce(sum(DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT) FILTER (WHERE DAYS_INSTALMENT > -30), 0) END AS installment_paid_late_30_sum,
  CASE WHEN count(*) FILTER (WHERE DAYS_INSTALMENT > -30) > 0 THEN
    coalesce(sum(AMT_PAYMENT - AMT_INSTALMENT) FILTER (WHERE DAYS_INSTALMENT > -30), 0) END AS installment_paid_over_30_sum,
  nullif(count(*) FILTER (WHERE DAYS_INSTALMENT > -30), 0) AS installment_paid_late_30_cnt,
  nullif(count(*) FILTER (WHERE DAYS_INSTALMENT > -30), 0) AS installment_paid_over_30_cnt
FROM i GROUP BY SK_ID_CURR
"""

INSTALLMENT_DPD_SQL = f"""
WITH i AS ({nan_free('installment_payments')})
SELECT *, CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT > 0 THEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT ELSE 0.0 END AS DPD,
  CASE WHEN DAYS_ENTRY_PAYMENT - DAYS_INSTALMENT < 0 THEN DAYS_INSTALMENT - DAYS_ENTRY_PAYMENT ELSE 0.0 END AS DBD
FROM i
"""

LATEST_MONTH_POS_SQL = """
SELECT * FROM pos_cash_balance WHERE MONTHS_BALANCE = (SELECT max(MONTHS_BALANCE) FROM pos_cash_balance)
"""

COUNT_DISTINCT_CREDIT_TYPES_SQL = """
SELECT SK_ID_CURR, count(DISTINCT CREDIT_TYPE) AS credit_types, count(*) AS loans FROM bureau GROUP BY SK_ID_CURR
"""

BUREAU_ROLLUP_SQL = f"""
WITH b AS ({CLEAN_BUREAU_SQL})
SELECT SK_ID_CURR, avg(SK_ID_BUREAU) AS b_SK_ID_BUREAU, avg(DAYS_CREDIT) AS b_DAYS_CREDIT,
  avg(CREDIT_DAY_OVERDUE) AS b_CREDIT_DAY_OVERDUE, avg(DAYS_CREDIT_ENDDATE) AS b_DAYS_CREDIT_ENDDATE,
  avg(DAYS_ENDDATE_FACT) AS b_DAYS_ENDDATE_FACT, avg(AMT_CREDIT_MAX_OVERDUE) AS b_AMT_CREDIT_MAX_OVERDUE,
  avg(CNT_CREDIT_PROLONG) AS b_CNT_CREDIT_PROLONG, avg(AMT_CREDIT_SUM) AS b_AMT_CREDIT_SUM,
  avg(AMT_CREDIT_SUM_DEBT) AS b_AMT_CREDIT_SUM_DEBT, avg(AMT_CREDIT_SUM_LIMIT) AS b_AMT_CREDIT_SUM_LIMIT,
  avg(AMT_CREDIT_SUM_OVERDUE) AS b_AMT_CREDIT_SUM_OVERDUE, avg(DAYS_CREDIT_UPDATE) AS b_DAYS_CREDIT_UPDATE,
  avg(AMT_ANNUITY) AS b_AMT_ANNUITY, count(*) AS b_buro_count
FROM b GROUP BY SK_ID_CURR
"""

INSTALLMENT_ROLLUP_SQL = f"""
WITH i AS ({INSTALLMENT_DPD_SQL})
SELECT SK_ID_CURR, avg(NUM_INSTALMENT_VERSION) AS i_NUM_INSTALMENT_VERSION, avg(NUM_INSTALMENT_NUMBER) AS i_NUM_INSTALMENT_NUMBER,
  avg(DAYS_INSTALMENT) AS i_DAYS_INSTALMENT, avg(DAYS_ENTRY_PAYMENT) AS i_DAYS_ENTRY_PAYMENT,
  avg(AMT_INSTALMENT) AS i_AMT_INSTALMENT, avg(AMT_PAYMENT) AS i_AMT_PAYMENT, avg(DPD) AS i_DPD, avg(DBD) AS i_DBD,
  count(*) AS i_SK_ID_PREV
FROM i GROUP BY SK_ID_CURR
"""

PREVIOUS_APPLICATION_ROLLUP_SQL = f"""
WITH p AS ({CLEAN_PREVIOUS_APPLICATION_SQL})
SELECT SK_ID_CURR, avg(AMT_ANNUITY) AS p_AMT_ANNUITY, avg(AMT_APPLICATION) AS p_AMT_APPLICATION,
  avg(AMT_CREDIT) AS p_AMT_CREDIT, avg(AMT_DOWN_PAYMENT) AS p_AMT_DOWN_PAYMENT, avg(DAYS_DECISION) AS p_DAYS_DECISION,
  avg(CNT_PAYMENT) AS p_CNT_PAYMENT, avg(DAYS_FIRST_DRAWING) AS p_DAYS_FIRST_DRAWING, avg(DAYS_FIRST_DUE) AS p_DAYS_FIRST_DUE,
  avg(DAYS_LAST_DUE_1ST_VERSION) AS p_DAYS_LAST_DUE_1ST_VERSION, avg(DAYS_LAST_DUE) AS p_DAYS_LAST_DUE,
  avg(DAYS_TERMINATION) AS p_DAYS_TERMINATION, avg(NFLAG_INSURED_ON_APPROVAL) AS p_NFLAG_INSURED_ON_APPROVAL,
  count(*) AS p_SK_ID_PREV
FROM p GROUP BY SK_ID_CURR
"""

POS_CASH_ROLLUP_SQL = f"""
WITH p AS ({nan_free('pos_cash_balance')})
SELECT SK_ID_CURR, avg(MONTHS_BALANCE) AS MONTHS_BALANCE, avg(CNT_INSTALMENT) AS CNT_INSTALMENT,
  avg(CNT_INSTALMENT_FUTURE) AS CNT_INSTALMENT_FUTURE, avg(SK_DPD) AS SK_DPD, avg(SK_DPD_DEF) AS SK_DPD_DEF,
  count(*) AS SK_ID_PREV
FROM p GROUP BY SK_ID_CURR
"""

CREDIT_CARD_ROLLUP_SQL = f"""
WITH c AS ({CLEAN_CREDIT_CARD_SQL})
SELECT SK_ID_CURR, avg(MONTHS_BALANCE) AS cc_bal_MONTHS_BALANCE, avg(AMT_BALANCE) AS cc_bal_AMT_BALANCE,
  avg(AMT_CREDIT_LIMIT_ACTUAL) AS cc_bal_AMT_CREDIT_LIMIT_ACTUAL, avg(AMT_DRAWINGS_ATM_CURRENT) AS cc_bal_AMT_DRAWINGS_ATM_CURRENT,
  avg(AMT_DRAWINGS_CURRENT) AS cc_bal_AMT_DRAWINGS_CURRENT, avg(AMT_PAYMENT_CURRENT) AS cc_bal_AMT_PAYMENT_CURRENT,
  avg(AMT_TOTAL_RECEIVABLE) AS cc_bal_AMT_TOTAL_RECEIVABLE, avg(CNT_DRAWINGS_ATM_CURRENT) AS cc_bal_CNT_DRAWINGS_ATM_CURRENT,
  avg(CNT_DRAWINGS_CURRENT) AS cc_bal_CNT_DRAWINGS_CURRENT, avg(CNT_INSTALMENT_MATURE_CUM) AS cc_bal_CNT_INSTALMENT_MATURE_CUM,
  avg(SK_DPD) AS cc_bal_SK_DPD, avg(SK_DPD_DEF) AS cc_bal_SK_DPD_DEF, count(*) AS cc_bal_SK_ID_PREV
FROM c GROUP BY SK_ID_CURR
"""

APPLICANT_CRAFTED_FEATURES_SQL = f"""
WITH a AS ({CLEAN_APPLICATION_SQL}),
r AS ({APPLICATION_RATIOS_SQL}),
n AS ({APPLICATION_RENEWAL_SQL}),
b AS ({BUREAU_FEATURES_SQL}),
c AS ({CREDIT_CARD_FEATURES_SQL}),
p AS ({POS_CASH_FEATURES_SQL}),
i AS ({INSTALLMENT_FEATURES_SQL})
SELECT a.SK_ID_CURR, a.TARGET, r.DAYS_EMPLOYED_PERC, r.INCOME_CREDIT_PERC, r.INCOME_PER_PERSON, r.ANNUITY_INCOME_PERC,
  r.PAYMENT_RATE, n.id_renewal_days_delay, b.last_30_CNT_CREDIT_PROLONG_sum,
  c.credit_card_total_installments, c.credit_card_number_of_loans, c.credit_card_installments_per_loan,
  c.credit_card_drawings_atm, c.credit_card_drawings_total, c.credit_card_cash_card_ratio, c.credit_card_monthly_diff,
  p.pos_cash_paid_late_12_cnt, p.SK_DPD_12_sum, p.pos_cash_paid_late_last_cnt, p.SK_DPD_last_sum,
  i.installment_paid_late_30_sum, i.installment_paid_over_30_sum, i.installment_paid_late_30_cnt,
  i.installment_paid_over_30_cnt
FROM a LEFT JOIN r USING (SK_ID_CURR) LEFT JOIN n USING (SK_ID_CURR) LEFT JOIN b USING (SK_ID_CURR)
  LEFT JOIN c USING (SK_ID_CURR) LEFT JOIN p USING (SK_ID_CURR) LEFT JOIN i USING (SK_ID_CURR)
"""

TARGET_STATS_SQL = """
SELECT count(*) AS rows, count(DISTINCT SK_ID_CURR) AS applicants,
  count(DISTINCT CASE WHEN TARGET = 1 THEN SK_ID_CURR END) AS defaulters,
  count(DISTINCT CASE WHEN TARGET = 1 THEN SK_ID_CURR END)::DOUBLE / nullif(count(DISTINCT SK_ID_CURR), 0) AS default_rate
FROM application
"""

COVERAGE_REPORT_SQL = """
WITH app AS (SELECT DISTINCT SK_ID_CURR, TARGET FROM application WHERE SK_ID_CURR IS NOT NULL),
ids AS (
  SELECT DISTINCT 'bureau' AS child, 'direct' AS via, SK_ID_CURR FROM bureau
  UNION ALL SELECT DISTINCT 'bureau_balance', 'bureau', SK_ID_CURR FROM bureau
    WHERE SK_ID_BUREAU IN (SELECT SK_ID_BUREAU FROM bureau_balance)
  UNION ALL SELECT DISTINCT 'pos_cash_balance', 'direct', SK_ID_CURR FROM pos_cash_balance
  UNION ALL SELECT DISTINCT 'credit_card_balance', 'direct', SK_ID_CURR FROM credit_card_balance
  UNION ALL SELECT DISTINCT 'installment_payments', 'direct', SK_ID_CURR FROM installment_payments
  UNION ALL SELECT DISTINCT 'previous_application', 'direct', SK_ID_CURR FROM previous_application
  UNION ALL SELECT DISTINCT 'pos_cash_balance', 'previous_application', SK_ID_CURR FROM pos_cash_balance
    WHERE SK_ID_PREV IN (SELECT SK_ID_PREV FROM previous_application)
  UNION ALL SELECT DISTINCT 'credit_card_balance', 'previous_application', SK_ID_CURR FROM credit_card_balance
    WHERE SK_ID_PREV IN (SELECT SK_ID_PREV FROM previous_application)
  UNION ALL SELECT DISTINCT 'installment_payments', 'previous_application', SK_ID_CURR FROM installment_payments
    WHERE SK_ID_PREV IN (SELECT SK_ID_PREV FROM previous_application)),
tot AS (SELECT count(DISTINCT SK_ID_CURR) AS n, count(DISTINCT CASE WHEN TARGET = 1 THEN SK_ID_CURR END) AS nb FROM app),
hit AS (SELECT child, via, count(DISTINCT ids.SK_ID_CURR) AS covered,
          count(DISTINCT CASE WHEN app.TARGET = 1 THEN ids.SK_ID_CURR END) AS covered_defaulters
        FROM ids JOIN app ON app.SK_ID_CURR = ids.SK_ID_CURR GROUP BY child, via)
SELECT child, via, covered, covered::DOUBLE / nullif((SELECT n FROM tot), 0) AS covered_share,
  covered_defaulters, covered_defaulters::DOUBLE / nullif((SELECT nb FROM tot), 0) AS defaulter_share
FROM hit
"""

VALUE_COUNTS_CHANNEL_SQL = """
SELECT CHANNEL_TYPE, count(*) AS count,
  count(*)::DOUBLE / (SELECT count(CHANNEL_TYPE) FROM previous_application) AS share
FROM previous_application WHERE CHANNEL_TYPE IS NOT NULL GROUP BY CHANNEL_TYPE
"""

DISTINCT_CATEGORIES_SQL = """
WITH t AS (SELECT NAME_CONTRACT_TYPE, NAME_CONTRACT_STATUS, CHANNEL_TYPE, NAME_CLIENT_TYPE, NAME_CASH_LOAN_PURPOSE
           FROM previous_application),
u AS (FROM t UNPIVOT INCLUDE NULLS (value FOR column_name IN
      (NAME_CONTRACT_TYPE, NAME_CONTRACT_STATUS, CHANNEL_TYPE, NAME_CLIENT_TYPE, NAME_CASH_LOAN_PURPOSE)))
SELECT column_name, value, count(*) AS rows FROM u GROUP BY column_name, value
"""

HISTOGRAM_SQL = f"""
WITH a AS ({nan_free('application')}),
x AS (SELECT AMT_CREDIT AS x FROM a WHERE AMT_CREDIT IS NOT NULL),
m AS (SELECT min(x) AS lo, max(x) AS hi, (max(x) - min(x)) / 10.0 AS w FROM x),
b AS (SELECT CASE WHEN m.w > 0 THEN (SELECT count(*) FROM generate_series(1, 9) g(k) WHERE x.x >= m.lo + k * m.w)
              ELSE 0 END AS bin FROM x, m),
c AS (SELECT bin, count(*) AS count FROM b GROUP BY bin)
SELECT s.bin::INTEGER AS bin, m.lo + s.bin * m.w AS lower, m.lo + (s.bin + 1) * m.w AS upper, coalesce(c.count, 0) AS count
FROM generate_series(0, 9) s(bin) CROSS JOIN m LEFT JOIN c ON c.bin = s.bin
"""

_APP_NUMERIC = ("SK_ID_CURR", "TARGET", "CNT_CHILDREN", "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY",
                "AMT_GOODS_PRICE", "DAYS_BIRTH", "DAYS_EMPLOYED", "DAYS_REGISTRATION", "DAYS_ID_PUBLISH",
                "OWN_CAR_AGE", "CNT_FAM_MEMBERS", "REGION_RATING_CLIENT", "EXT_SOURCE_1", "EXT_SOURCE_2",
                "EXT_SOURCE_3", "DAYS_LAST_PHONE_CHANGE", "FLAG_DOCUMENT_3", "FLAG_DOCUMENT_12",
                "AMT_REQ_CREDIT_BUREAU_YEAR")

DESCRIBE_APPLICATION_SQL = f"""
WITH a AS ({nan_free('application')}),
w AS (SELECT {', '.join(f'{c}::DOUBLE AS {c}' for c in _APP_NUMERIC)} FROM a),
u AS (UNPIVOT w ON COLUMNS(*) INTO NAME column_name VALUE value),
s AS (SELECT column_name, count(value) AS count, avg(value) AS mean,
        CASE WHEN count(value) >= 2 THEN stddev_samp(value) END AS std, min(value) AS min,
        quantile_cont(value, 0.25) AS p25, quantile_cont(value, 0.5) AS p50, quantile_cont(value, 0.75) AS p75,
        max(value) AS max
      FROM u GROUP BY column_name),
names AS (SELECT unnest([{', '.join(repr(c) for c in _APP_NUMERIC)}]) AS column_name)
SELECT names.column_name, coalesce(s.count, 0) AS count, s.mean, s.std, s.min, s.p25, s.p50, s.p75, s.max
FROM names LEFT JOIN s USING (column_name)
"""

TABLE_OVERVIEW_SQL = """
WITH counts AS (
  SELECT 'application' AS table_name, count(*) AS row_count FROM application
  UNION ALL SELECT 'bureau', count(*) FROM bureau
  UNION ALL SELECT 'bureau_balance', count(*) FROM bureau_balance
  UNION ALL SELECT 'previous_application', count(*) FROM previous_application
  UNION ALL SELECT 'credit_card_balance', count(*) FROM credit_card_balance
  UNION ALL SELECT 'pos_cash_balance', count(*) FROM pos_cash_balance
  UNION ALL SELECT 'installment_payments', count(*) FROM installment_payments),
cols AS (SELECT table_name, count(*)::INTEGER AS column_count,
           count(*) FILTER (WHERE data_type = 'VARCHAR')::INTEGER AS text_columns,
           count(*) FILTER (WHERE data_type IN ('BIGINT', 'INTEGER', 'DOUBLE', 'FLOAT', 'SMALLINT', 'TINYINT'))::INTEGER
             AS numeric_columns
         FROM information_schema.columns GROUP BY table_name)
SELECT counts.table_name, row_count, column_count, text_columns, numeric_columns
FROM counts JOIN cols USING (table_name)
"""


def _audit_sql() -> str:
    cleaned = {"application": CLEAN_APPLICATION_SQL, "bureau": CLEAN_BUREAU_SQL,
               "credit_card_balance": CLEAN_CREDIT_CARD_SQL, "previous_application": CLEAN_PREVIOUS_APPLICATION_SQL}

    def cond(column, rule, param):
        if rule == "sentinel":
            return f"{column} = {param!r}" if isinstance(param, str) else f"{column} = {param}"
        if rule in ("below", "negative"):
            return f"{column} < {param}"
        return f"{column} IS NULL"

    parts = []
    for table, column, rule, param in cleaning.audit_rules():
        c = cond(column, rule, param)
        parts.append(f"SELECT '{table}' AS table_name, '{column}' AS column_name, '{rule}' AS rule, "
                     f"(SELECT count(*) FROM ({nan_free(table)}) WHERE {c}) AS before, "
                     f"(SELECT count(*) FROM ({cleaned[table]}) WHERE {c}) AS after")
    return "\nUNION ALL\n".join(parts)


CLEANING_AUDIT_SQL = _audit_sql()


def _application_columns() -> tuple[list[tuple[str, str]], list[str]]:
    from riskframe.sources.tables import schema_columns

    cols = schema_columns("application")
    return cols, [c for c, t in cols if t == "string"]


def _profile_basic_sql() -> str:
    cols, _ = _application_columns()
    as_text = ", ".join(f"({c} + 0.0)::VARCHAR AS {c}" if t != "string" else f"{c}" for c, t in cols)
    types = " UNION ALL ".join(f"SELECT '{c}' AS column_name, '{t}' AS data_type, {i} AS pos"
                               for i, (c, t) in enumerate(cols))
    return f"""
WITH a AS ({nan_free('application')}),
t AS (SELECT {as_text} FROM a),
u AS (FROM t UNPIVOT INCLUDE NULLS (value FOR column_name IN ({', '.join(c for c, _ in cols)}))),
s AS (SELECT column_name, count(*) AS size, count(*) FILTER (WHERE value IS NULL)::DOUBLE / count(*) AS missing,
        count(DISTINCT value) AS "distinct" FROM u GROUP BY column_name),
ty AS ({types})
SELECT ty.column_name, ty.data_type, s.size, s.missing, s."distinct" FROM ty JOIN s USING (column_name)
"""


COLUMN_PROFILE_BASIC_SQL = _profile_basic_sql()


def _text_unpivot_sql() -> str:
    _, text = _application_columns()
    return f"""
c AS ({CLEAN_APPLICATION_SQL}),
u AS (FROM (SELECT SK_ID_CURR, {', '.join(text)} FROM c) UNPIVOT INCLUDE NULLS (value FOR column_name IN ({', '.join(text)}))),
st AS (SELECT column_name, count(DISTINCT value) AS nd, bool_or(value IS NULL) AS has_null, min(value) AS lo,
         max(value) AS hi FROM u GROUP BY column_name),
q AS (SELECT * FROM st WHERE nd + CASE WHEN has_null THEN 1 ELSE 0 END <= 2)"""


ENCODE_BINARY_APPLICATION_SQL = f"""
WITH {_text_unpivot_sql()}
SELECT u.SK_ID_CURR, u.column_name,
  CASE WHEN q.nd = 2 THEN CASE WHEN u.value = q.hi THEN 1 ELSE 0 END
       WHEN q.has_null AND q.nd = 1 THEN CASE WHEN u.value IS NULL THEN 1 ELSE 0 END
       ELSE 0 END AS code
FROM u JOIN q USING (column_name)
"""

ONE_HOT_APPLICATION_SQL = f"""
WITH {_text_unpivot_sql()},
rest AS (SELECT u.* FROM u WHERE column_name NOT IN (SELECT column_name FROM q)),
levels AS (SELECT DISTINCT column_name, value FROM rest WHERE value IS NOT NULL
           UNION ALL SELECT DISTINCT column_name, NULL FROM rest)
SELECT r.SK_ID_CURR, r.column_name AS source_column,
  r.column_name || '_' || coalesce(l.value, 'nan') AS indicator,
  CASE WHEN l.value IS NULL THEN (r.value IS NULL)::INTEGER ELSE coalesce((r.value = l.value)::INTEGER, 0) END AS value
FROM rest r JOIN levels l ON l.column_name = r.column_name
"""
