"""Metric reports for an external score: how well 1 - EXT_SOURCE_2 ranks defaulters.

Rows are applicants whose EXT_SOURCE_2 is present; the score is
``1 - EXT_SOURCE_2`` (a higher external score means a safer applicant), the
label is TARGET and the hard prediction is ``score >= 0.5``.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import metrics
from riskframe.sources.tables import LABEL, read_table


def scored_applicants(spark: SparkSession, data_dir: str, column: str = "EXT_SOURCE_2") -> DataFrame:
    app = read_table(spark, data_dir, "application")
    score = F.lit(1.0) - F.col(column)
    return app.where(F.col(column).isNotNull()).select(
        F.col(LABEL).alias("label"), score.alias("score"), (score >= 0.5).cast("int").alias("prediction"))


def classification_metrics(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.classification_metrics(scored_applicants(spark, data_dir))


def roc_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.roc_curve(scored_applicants(spark, data_dir)).select("threshold", "tp", "fp", "tpr", "fpr")


def auc_score(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.auc(scored_applicants(spark, data_dir))


def ks_statistic(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.ks_statistic(scored_applicants(spark, data_dir))


def ks_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.ks_curve(scored_applicants(spark, data_dir))


def lift_curve(spark: SparkSession, data_dir: str) -> DataFrame:
    return metrics.lift_curve(scored_applicants(spark, data_dir))


# --- check SQL (DuckDB) -------------------------------------------------------------

_SCORED = """
SELECT TARGET AS label, 1.0 - EXT_SOURCE_2 AS score, CASE WHEN 1.0 - EXT_SOURCE_2 >= 0.5 THEN 1 ELSE 0 END AS prediction
FROM application WHERE EXT_SOURCE_2 IS NOT NULL AND NOT isnan(EXT_SOURCE_2)
"""

CLASSIFICATION_METRICS_SQL = f"""
WITH s AS ({_SCORED})
SELECT count(*) AS rows, coalesce(count(*) FILTER (WHERE prediction = label)::DOUBLE / nullif(count(*), 0), 0) AS accuracy,
  coalesce(count(*) FILTER (WHERE prediction = 1 AND label = 1)::DOUBLE / nullif(count(*) FILTER (WHERE prediction = 1), 0), 0)
    AS precision,
  coalesce(count(*) FILTER (WHERE prediction = 1 AND label = 1)::DOUBLE / nullif(count(*) FILTER (WHERE label = 1), 0), 0)
    AS recall
FROM s
"""

_ROC = f"""
WITH s AS ({_SCORED}),
g AS (SELECT score AS threshold, count(*) FILTER (WHERE label = 1) AS pos, count(*) FILTER (WHERE label = 0) AS neg
      FROM s GROUP BY score),
c AS (SELECT threshold, pos, neg,
        sum(pos) OVER (ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS tp,
        sum(neg) OVER (ORDER BY threshold DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS fp
      FROM g)
SELECT threshold, pos, neg, tp::BIGINT AS tp, fp::BIGINT AS fp,
  tp::DOUBLE / nullif((SELECT sum(pos) FROM g), 0) AS tpr, fp::DOUBLE / nullif((SELECT sum(neg) FROM g), 0) AS fpr
FROM c
"""

ROC_CURVE_SQL = f"WITH r AS ({_ROC}) SELECT threshold, tp, fp, tpr, fpr FROM r"

AUC_SCORE_SQL = f"""
WITH r AS ({_ROC})
SELECT sum(neg * ((tp - pos) + 0.5 * pos)) / nullif(sum(pos)::DOUBLE * sum(neg), 0) AS auc FROM r
"""

KS_STATISTIC_SQL = f"""
WITH r AS ({_ROC})
SELECT tpr - fpr AS ks, threshold, fpr, tpr FROM r ORDER BY tpr - fpr DESC, threshold DESC LIMIT 1
"""

KS_CURVE_SQL = f"""
WITH r AS ({_ROC})
SELECT threshold, tpr - fpr AS gap, 1.0 - fpr AS good_below, 1.0 - tpr AS bad_below FROM r
"""

LIFT_CURVE_SQL = f"""
WITH s AS ({_SCORED}),
b AS (SELECT 1 AS class, score AS t, CASE WHEN label = 1 THEN 1 ELSE 0 END AS hit FROM s
      UNION ALL SELECT 0, 1.0 - score, CASE WHEN label = 0 THEN 1 ELSE 0 END FROM s),
g AS (SELECT class, t, count(*) AS rows, sum(hit) AS hits FROM b GROUP BY class, t),
c AS (SELECT class, t,
        sum(rows) OVER (PARTITION BY class ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cr,
        sum(hits) OVER (PARTITION BY class ORDER BY t DESC ROWS BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS ch,
        sum(rows) OVER (PARTITION BY class) AS ar, sum(hits) OVER (PARTITION BY class) AS ah
      FROM g)
SELECT class, t AS threshold, cr::DOUBLE / nullif(ar, 0) AS taken, ch::DOUBLE / nullif(ah, 0) AS captured,
  (ch::DOUBLE / nullif(ah, 0)) / nullif(cr::DOUBLE / nullif(ar, 0), 0) AS lift
FROM c
"""
