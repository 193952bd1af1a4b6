"""Per-applicant (or per-loan) feature builders over the credit tables.

Each builder is one aggregation per table (partial aggregation before the
shuffle, so a hot applicant costs no more than its share of map-side work),
and returns one row per key present in its input.  Windowed features
("last p days/months") are conditional sums inside the same ``groupBy``,
never a filtered self-join.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from riskframe.functions.expressions import days_past_due, flag, previous_threshold, ratio, status_level
from riskframe.operators.relational import lag_diff
from riskframe.operators.rollups import NO_MEANS, TwoStepMeans, quoted

KEY = "SK_ID_CURR"


def application_ratios(app: DataFrame) -> DataFrame:
    """Five ratios per applicant; NULL on a missing operand or a zero divisor."""
    return app.select(
        F.col(KEY),
        ratio("DAYS_EMPLOYED", "DAYS_BIRTH").alias("DAYS_EMPLOYED_PERC"),
        ratio("AMT_INCOME_TOTAL", "AMT_CREDIT").alias("INCOME_CREDIT_PERC"),
        ratio("AMT_INCOME_TOTAL", "CNT_FAM_MEMBERS").alias("INCOME_PER_PERSON"),
        ratio("AMT_ANNUITY", "AMT_INCOME_TOTAL").alias("ANNUITY_INCOME_PERC"),
        ratio("AMT_ANNUITY", "AMT_CREDIT").alias("PAYMENT_RATE"),
    )


def application_renewal_features(app: DataFrame) -> DataFrame:
    """Identity-document renewal timing.

    x = DAYS_ID_PUBLISH - DAYS_BIRTH; the renewal age passed is the largest of
    0, 20, 25, 45 years strictly below x; the delay is -1 up to the 20-year
    renewal, else the days since the renewal age passed.
    """
    x = (F.col("DAYS_ID_PUBLISH") - F.col("DAYS_BIRTH")).cast("double")
    issue = previous_threshold(x)
    delay = F.when(issue.isNull(), F.lit(None).cast("double")).when(issue <= 7320, F.lit(-1.0)).otherwise(x - issue)
    return app.select(
        F.col(KEY),
        x.alias("id_renewal_days"),
        issue.alias("id_renewal_days_issue"),
        delay.alias("id_renewal_days_delay"),
        ratio("AMT_INCOME_TOTAL", "CNT_FAM_MEMBERS").alias("income_per_person"),
    )


def _windowed_sum(in_window, value):
    """Sum of ``value`` (NULL as 0) over rows in the window; NULL when no row is in it."""
    return F.sum(F.when(in_window, F.coalesce(value, F.lit(0))))


def recent_prolongations(period: int = 30) -> Column:
    """Aggregate over an applicant's external loans: prolongations of those opened in the last ``period`` days."""
    recent = F.col("DAYS_CREDIT") >= F.lit(-period)
    return _windowed_sum(recent, F.col("CNT_CREDIT_PROLONG")).cast("double").alias(f"last_{period}_CNT_CREDIT_PROLONG_sum")


def bureau_features(bureau: DataFrame, period: int = 30) -> DataFrame:
    """Past-loan count, total debt and credit, and recent prolongations per applicant."""
    return bureau.groupBy(KEY).agg(
        F.count("DAYS_CREDIT").alias("bureau_number_of_past_loans"),
        F.coalesce(F.sum("AMT_CREDIT_SUM_DEBT"), F.lit(0.0)).alias("bureau_total_customer_debt"),
        F.coalesce(F.sum("AMT_CREDIT_SUM"), F.lit(0.0)).alias("bureau_total_customer_credit"),
        recent_prolongations(period),
    )


def bureau_extended_features(bureau: DataFrame) -> DataFrame:
    """Debt-to-credit ratio and past loans per distinct credit type, per applicant."""
    agg = bureau.groupBy(KEY).agg(
        F.coalesce(F.sum("AMT_CREDIT_SUM_DEBT"), F.lit(0.0)).alias("_debt"),
        F.coalesce(F.sum("AMT_CREDIT_SUM"), F.lit(0.0)).alias("_credit"),
        F.count("DAYS_CREDIT").alias("_loans"),
        F.count_distinct("CREDIT_TYPE").alias("_types"),
    )
    return agg.select(
        KEY,
        ratio("_debt", "_credit").alias("bureau_debt_credit_ratio"),
        ratio("_loans", "_types").alias("bureau_average_of_past_loans_per_type"),
    )


def bureau_balance_features(bureau_balance: DataFrame, period: int = 2) -> DataFrame:
    """Per external loan: summed delinquency levels over the last ``period`` months."""
    recent = F.col("MONTHS_BALANCE") >= F.lit(-period)
    return bureau_balance.groupBy("SK_ID_BUREAU").agg(
        _windowed_sum(recent, status_level("STATUS")).cast("bigint").alias(f"last_{period}_bureau_balance_dpd_level_sum")
    )


def applicant_delinquency(application: DataFrame, bureau: DataFrame, levels: DataFrame) -> DataFrame:
    """Loans with a balance history, and sum and mean of their levels, for each applicant.

    ``levels`` is the result of :func:`bureau_balance_features`; repeated bureau rows count once.
    """
    level = F.col("last_2_bureau_balance_dpd_level_sum")
    owned = bureau.select("SK_ID_BUREAU", "SK_ID_CURR").distinct().join(levels, "SK_ID_BUREAU")
    summed = owned.groupBy("SK_ID_CURR").agg(
        F.count("*").alias("bb_loans"), F.sum(level).cast("bigint").alias("bb_dpd_level_sum"), F.avg(level).alias("bb_dpd_level_mean"))
    return application.select("SK_ID_CURR").join(summed, "SK_ID_CURR", "left")


def category_shares(application: DataFrame, histories: dict[str, DataFrame]) -> DataFrame:
    """Per applicant, history table, text column and category: the share of the applicant's rows.

    A missing value is a category of its own.  Rows are counted before the shuffle, so an
    applicant with very many rows costs no more there than one with few.
    """
    parts = []
    for name, df in histories.items():
        texts = [c for c, kind in df.dtypes if kind == "string"]
        counts = (df.select("SK_ID_CURR", *texts).unpivot(["SK_ID_CURR"], texts, "column_name", "category")
                  .groupBy("SK_ID_CURR", "column_name", "category").agg(F.count("*").alias("n")))
        parts.append(counts.withColumn("table_name", F.lit(name)))
    counts = reduce(DataFrame.unionByName, parts)
    whole = Window.partitionBy("SK_ID_CURR", "table_name", "column_name")
    shares = counts.withColumn("share", F.col("n") / F.sum("n").over(whole))
    return shares.join(application.select("SK_ID_CURR"), "SK_ID_CURR", "left_semi").select(
        "SK_ID_CURR", "table_name", "column_name", "category", "share")


def refused(prev: DataFrame, out: str) -> DataFrame:
    """Adds 1.0 for refused applications and 0.0 for all others."""
    return prev.withColumn(out, flag(F.col("NAME_CONTRACT_STATUS") == F.lit("Refused")).cast("double"))


def previous_application_features(prev: DataFrame) -> DataFrame:
    """Latest named sales channel and share of refused earlier applications.

    Latest = greatest DAYS_DECISION with a missing day counting as the latest,
    then greatest SK_ID_PREV; rows without a channel are skipped.
    """
    d = F.col("DAYS_DECISION")
    order = F.when(F.col("CHANNEL_TYPE").isNotNull(),
                   F.struct(d.isNull().alias("n"), F.coalesce(d, F.lit(0.0)).alias("d"), F.col("SK_ID_PREV").alias("p")))
    return refused(prev, "_refused").groupBy(KEY).agg(
        F.max_by("CHANNEL_TYPE", order).alias("previous_application_channel_type"),
        F.avg("_refused").alias("previous_application_fraction_of_refused_applications"),
    )


CARD_ORDER = ["MONTHS_BALANCE", "SK_ID_PREV", "AMT_BALANCE"]


def card_balance_monthly_diff(cards: DataFrame) -> DataFrame:
    """Per statement: balance minus the applicant's previous statement's balance,
    all cards interleaved by month, then card id, then balance."""
    rows = cards.select("SK_ID_PREV", KEY, "MONTHS_BALANCE", "AMT_BALANCE")
    return lag_diff(rows, KEY, CARD_ORDER, "AMT_BALANCE", "balance_diff")


def credit_card_features(cards: DataFrame, means: TwoStepMeans = NO_MEANS) -> DataFrame:
    """Seven card features per applicant from cleaned card statements, after ``means`` of the same rows.

    Two aggregation levels, (applicant, card) then applicant, so a per-card
    maximum can be summed and the monthly differences' sum and count travel
    along without another pass.
    """
    diffs = card_balance_monthly_diff(cards).select(KEY, "SK_ID_PREV", "balance_diff")
    per_card_amounts = cards.groupBy(KEY, "SK_ID_PREV").agg(
        F.max("CNT_INSTALMENT_MATURE_CUM").alias("_mature"),
        F.sum("AMT_DRAWINGS_ATM_CURRENT").alias("_atm"),
        F.sum("AMT_DRAWINGS_CURRENT").alias("_draw"),
        *means.by_loan,
    )
    per_card_diffs = diffs.groupBy(KEY, "SK_ID_PREV").agg(
        F.sum("balance_diff").alias("_diff_sum"), F.count("balance_diff").alias("_diff_n"))
    per_card = per_card_amounts.join(per_card_diffs, on=[KEY, "SK_ID_PREV"], how="left")
    agg = per_card.groupBy(KEY).agg(
        F.coalesce(F.sum("_mature"), F.lit(0.0)).alias("credit_card_total_installments"),
        F.count(F.lit(1)).alias("credit_card_number_of_loans"),
        F.coalesce(F.sum("_atm"), F.lit(0.0)).alias("credit_card_drawings_atm"),
        F.coalesce(F.sum("_draw"), F.lit(0.0)).alias("credit_card_drawings_total"),
        F.sum("_diff_sum").alias("_ds"),
        F.sum("_diff_n").alias("_dn"),
        *means.by_applicant,
    )
    return agg.select(
        KEY,
        *[quoted(c) for c in means.names],
        F.col("credit_card_total_installments").cast("double").alias("credit_card_total_installments"),
        F.col("credit_card_number_of_loans").cast("bigint").alias("credit_card_number_of_loans"),
        ratio("credit_card_total_installments", "credit_card_number_of_loans").alias("credit_card_installments_per_loan"),
        "credit_card_drawings_atm",
        "credit_card_drawings_total",
        ratio("credit_card_drawings_atm", "credit_card_drawings_total").alias("credit_card_cash_card_ratio"),
        F.when(F.col("_dn") > 0, ratio("_ds", "_dn")).alias("credit_card_monthly_diff"),
    )


def pos_cash_features(pos: DataFrame, period: int = 12, means: TwoStepMeans = NO_MEANS) -> DataFrame:
    """Late months and days past due: in the last ``period`` months, and over the
    whole life of loans that still report in the table-wide latest month; ``means``
    of the same rows come first.

    Rows are first summarised per (applicant, loan) with partial aggregation;
    a loan is "latest" when any of its summaries reaches the global maximum
    month (a scalar subquery), decided by a window per loan id over the small
    summary table.
    """
    in_window = F.col("MONTHS_BALANCE") >= F.lit(-period)
    late = F.col("SK_DPD") > 0
    per_loan = pos.groupBy(KEY, "SK_ID_PREV").agg(
        F.sum(F.when(in_window, F.lit(1))).alias("_w_rows"),
        F.sum(F.when(in_window & late, F.lit(1)).otherwise(F.lit(0))).alias("_w_late"),
        F.sum(F.when(in_window, F.coalesce(F.col("SK_DPD"), F.lit(0)))).alias("_w_dpd"),
        F.sum(flag(late)).alias("_all_late"),
        F.sum(F.coalesce(F.col("SK_DPD"), F.lit(0))).alias("_all_dpd"),
        F.max("MONTHS_BALANCE").alias("_max_month"),
        *means.by_loan,
    )
    latest_month = pos.agg(F.max("MONTHS_BALANCE")).scalar()
    is_latest = F.max(F.col("_max_month")).over(Window.partitionBy("SK_ID_PREV")) == latest_month
    marked = per_loan.select("*", is_latest.alias("_latest"))
    agg = marked.groupBy(KEY).agg(
        F.sum("_w_rows").alias("_w_rows"),
        F.sum("_w_late").alias("_w_late"),
        F.sum("_w_dpd").alias("_w_dpd"),
        F.sum(F.when(F.col("_latest"), F.col("_all_late"))).alias("_l_late"),
        F.sum(F.when(F.col("_latest"), F.col("_all_dpd"))).alias("_l_dpd"),
        *means.by_applicant,
    )
    has_window = F.col("_w_rows").isNotNull()
    return agg.select(
        KEY,
        *[quoted(c) for c in means.names],
        F.when(has_window, F.col("_w_late")).cast("bigint").alias(f"pos_cash_paid_late_{period}_cnt"),
        F.when(has_window, F.col("_w_dpd")).cast("bigint").alias(f"SK_DPD_{period}_sum"),
        F.col("_l_late").cast("bigint").alias("pos_cash_paid_late_last_cnt"),
        F.col("_l_dpd").cast("bigint").alias("SK_DPD_last_sum"),
    )


def installment_days_past_due(inst: DataFrame) -> DataFrame:
    """Adds DPD (days paid after the due day) and DBD (days paid before it); 0 when unknown."""
    dpd, dbd = days_past_due("DAYS_ENTRY_PAYMENT", "DAYS_INSTALMENT")
    return inst.select("*", dpd.alias("DPD"), dbd.alias("DBD"))


def recent_payments(period: int = 30, count_flagged: bool = False) -> list[Column]:
    """Aggregates over an applicant's payments: signed days late and amount overpaid over
    instalments due in the last ``period`` days.

    The two ``_cnt`` columns count window rows; ``count_flagged=True`` counts only
    late (resp. overpaid) rows instead.
    """
    w = F.col("DAYS_INSTALMENT") > F.lit(-period)
    late = F.col("DAYS_ENTRY_PAYMENT") - F.col("DAYS_INSTALMENT")
    over = F.col("AMT_PAYMENT") - F.col("AMT_INSTALMENT")
    if count_flagged:
        late_cnt = F.sum(F.when(w, flag(late > 0)))
        over_cnt = F.sum(F.when(w, flag(over > 0)))
    else:
        late_cnt = over_cnt = F.sum(F.when(w, F.lit(1)))
    some = F.count_if(w) > 0
    return [
        F.when(some, F.coalesce(F.sum(F.when(w, late)), F.lit(0.0))).cast("double").alias(f"installment_paid_late_{period}_sum"),
        F.when(some, F.coalesce(F.sum(F.when(w, over)), F.lit(0.0))).cast("double").alias(f"installment_paid_over_{period}_sum"),
        late_cnt.cast("bigint").alias(f"installment_paid_late_{period}_cnt"),
        over_cnt.cast("bigint").alias(f"installment_paid_over_{period}_cnt"),
    ]


def installment_features(inst: DataFrame, period: int = 30, count_flagged: bool = False) -> DataFrame:
    """One row per applicant with the aggregates of :func:`recent_payments`."""
    return inst.groupBy(KEY).agg(*recent_payments(period, count_flagged))


def latest_month_rows(pos: DataFrame) -> DataFrame:
    """Rows in the latest month present in the whole table."""
    top = pos.agg(F.max("MONTHS_BALANCE")).scalar()
    return pos.where(F.col("MONTHS_BALANCE") == top)


def count_distinct_credit_types(bureau: DataFrame) -> DataFrame:
    """Distinct non-null credit types and rows per applicant."""
    return bureau.groupBy(KEY).agg(
        F.count_distinct("CREDIT_TYPE").cast("bigint").alias("credit_types"),
        F.count(F.lit(1)).cast("bigint").alias("loans"),
    )
