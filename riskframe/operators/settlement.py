"""Instalments put together from their payments."""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

INSTALMENT = ("SK_ID_PREV", "SK_ID_CURR", "NUM_INSTALMENT_VERSION", "NUM_INSTALMENT_NUMBER", "DAYS_INSTALMENT", "AMT_INSTALMENT")
TOLERANCE = 0.005  # half a cent


def installment_settlement(payments: DataFrame) -> DataFrame:
    """When each instalment was paid in full, how many days late, and what is unpaid.

    Every row is a payment, a missing amount counting as 0.  Payments without a day
    count as paid but settle nothing.  Payments are summed by day before the running
    sum, so an instalment takes one row a day there, however many payments it has.
    """
    day, due = F.col("DAYS_ENTRY_PAYMENT"), F.col("AMT_INSTALMENT")
    daily = payments.groupBy(*INSTALMENT, "DAYS_ENTRY_PAYMENT").agg(F.sum(F.coalesce("AMT_PAYMENT", F.lit(0.0))).alias("amount"))
    so_far = F.sum(F.when(day.isNotNull(), F.col("amount"))).over(Window.partitionBy(*INSTALMENT).orderBy(day.asc_nulls_last()))
    settled = daily.withColumn("settles", day.isNotNull() & (so_far >= due - TOLERANCE)).groupBy(*INSTALMENT).agg(
        F.sum("amount").alias("paid"), F.min(F.when(F.col("settles"), day)).cast("double").alias("settled_day"))
    unpaid = due - F.col("paid")
    return settled.select(*INSTALMENT, "paid", "settled_day", (F.col("settled_day") - F.col("DAYS_INSTALMENT")).alias("days_late"),
                          F.when(unpaid < TOLERANCE, F.lit(0.0)).otherwise(unpaid).alias("unpaid"))
