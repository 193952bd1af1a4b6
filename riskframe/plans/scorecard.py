"""Scorecard jobs on the crafted feature table: IV, selection, WOE, ChiMerge, stepwise.

All fitting uses the training split only (seeded hash of the applicant id);
test rows are only ever transformed with the training fit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from riskframe.operators import chimerge, cleaning, metrics, models, selection
from riskframe.operators.drift import feature_drift
from riskframe.operators.stepwise import forward_select
from riskframe.operators.woe import WoeModel, fit_woe, information_value, top_bottom
from riskframe.plans.credit import save_crafted_features
from riskframe.plans.modelling import with_split
from riskframe.session import work_path
from riskframe.sources.stages import load_stage, save_stage
from riskframe.sources.tables import KEY, LABEL, read_table


def _crafted_split(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    crafted = with_split(spark.read.parquet(save_crafted_features(spark, data_dir))).persist()
    feats = [c for c in crafted.columns if c not in (KEY, LABEL, "u", "split")]
    return crafted, feats


def _train(crafted: DataFrame) -> DataFrame:
    return crafted.where(F.col("split") == "train")


def application_information_value(spark: SparkSession, data_dir: str) -> DataFrame:
    app = read_table(spark, data_dir, "application")
    return information_value(app, [c for c in app.columns if c not in (KEY, LABEL)], LABEL)


def top_bottom_iv(spark: SparkSession, data_dir: str) -> DataFrame:
    return top_bottom(application_information_value(spark, data_dir), 10)


def applicant_drift_report(spark: SparkSession, data_dir: str) -> DataFrame:
    """Shift of every applicant column and crafted feature from the training to the test applicants."""
    app = cleaning.clean_application(read_table(spark, data_dir, "application"))
    crafted = spark.read.parquet(save_crafted_features(spark, data_dir)).drop(LABEL)
    features = [c for c in dict.fromkeys([*app.columns, *crafted.columns]) if c not in (KEY, LABEL)]
    applicants = with_split(app.join(crafted.drop(*[c for c in app.columns if c != KEY]), KEY))
    path = save_stage(applicants.select(*features, (F.col("split") == "test").alias("is_new")), work_path(spark, "drift_input"))
    return feature_drift(load_stage(spark, path), features, "is_new")


def drop_sparse_columns(spark: SparkSession, data_dir: str) -> DataFrame:
    crafted, feats = _crafted_split(spark, data_dir)
    return selection.drop_sparse(_train(crafted), feats, 0.5)


def drop_low_iv(spark: SparkSession, data_dir: str) -> DataFrame:
    crafted, feats = _crafted_split(spark, data_dir)
    return selection.drop_low_iv(_train(crafted), feats, LABEL, 0.02)


def drop_correlated(spark: SparkSession, data_dir: str) -> DataFrame:
    crafted, feats = _crafted_split(spark, data_dir)
    return selection.drop_correlated(_train(crafted), feats, LABEL, 0.7)


def feature_selection_report(spark: SparkSession, data_dir: str) -> DataFrame:
    crafted, feats = _crafted_split(spark, data_dir)
    report, selected = selection.select_features(_train(crafted), feats, LABEL, keep=(KEY, LABEL))
    save_stage(selected, work_path(spark, "selected_features"))
    return report


def woe_table(spark: SparkSession, data_dir: str) -> DataFrame:
    crafted, feats = _crafted_split(spark, data_dir)
    _, table = fit_woe(_train(crafted), feats, LABEL)
    return table.select("feature", "bin_kind", "bin_value", "bad", "good", "woe")


def woe_transform(spark: SparkSession, data_dir: str) -> DataFrame:
    """Test applicants' crafted features as training-fit WOE; the fit is saved and reloaded."""
    crafted, feats = _crafted_split(spark, data_dir)
    model, _ = fit_woe(_train(crafted), feats, LABEL)
    path = model.save(spark, work_path(spark, "woe_crafted"))
    reloaded = WoeModel.load(spark, path)
    return reloaded.transform_long(crafted.where(F.col("split") == "test"), [KEY, LABEL], feats)


def chi_merge_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    crafted, feats = _crafted_split(spark, data_dir)
    return chimerge.fit_chi_bins(_train(crafted), feats, LABEL, 0.05)


def chi_bin_edges(spark: SparkSession, data_dir: str) -> DataFrame:
    """Edges of the merged bins, so that any value's bin can be told."""
    crafted, feats = _crafted_split(spark, data_dir)
    return chimerge.bin_edges(chimerge.fit_chi_bins(_train(crafted), feats, LABEL, 0.05))


def apply_chi_bins(spark: SparkSession, data_dir: str) -> DataFrame:
    crafted, feats = _crafted_split(spark, data_dir)
    cuts = chimerge.chi_cuts(chimerge.fit_chi_bins(_train(crafted), feats, LABEL, 0.05))
    return chimerge.apply_chi_bins(crafted, cuts, [KEY, LABEL, "split"])


def forward_stepwise_selection(spark: SparkSession, data_dir: str) -> DataFrame:
    crafted, feats = _crafted_split(spark, data_dir)
    train = _train(crafted)
    model, _ = fit_woe(train, feats, LABEL)
    encoded = model.transform(train, feats).select(LABEL, *feats).checkpoint()
    path = forward_select(encoded, feats)
    return spark.createDataFrame(path, "step int, feature string, ks double")


def scorecard_training(spark: SparkSession, data_dir: str) -> DataFrame:
    """Split, select, ChiMerge-bin, WOE-encode the bins, choose features stepwise
    and fit the final logistic scorecard; report each chosen feature with its
    coefficient and the held-out KS and AUC."""
    crafted, feats = _crafted_split(spark, data_dir)
    train, test = _train(crafted), crafted.where(F.col("split") == "test")
    report, _ = selection.select_features(train, feats, LABEL, keep=(KEY, LABEL))
    kept = [r["feature"] for r in report.where("kept").collect()]
    if not kept:
        return spark.createDataFrame([], "step int, feature string, train_ks double, coefficient double, "
                                         "test_ks double, test_auc double")
    cuts = chimerge.chi_cuts(chimerge.fit_chi_bins(train, kept, LABEL, 0.05))

    def binned(df):
        return df.select(KEY, LABEL, *[chimerge.chi_bin(F.col(f), cuts.get(f, [])).alias(f) for f in kept])

    train_bins, test_bins = binned(train), binned(test)
    woe, _ = fit_woe(train_bins, kept, LABEL, max_value_bins=10**6)
    woe.save(spark, work_path(spark, "scorecard_woe"))
    train_w = woe.transform(train_bins, kept).checkpoint()
    test_w = woe.transform(test_bins, kept)
    path = forward_select(train_w, kept)
    chosen = [f for _, f, _ in path] or kept[:1]
    lr = models.logistic(train_w.count()).fit(models.assemble(train_w, chosen))
    lr.write().save(work_path(spark, "scorecard_model"))
    scored = models.score_with(lr, models.assemble(test_w, chosen), [LABEL])
    test_ks = metrics.ks_statistic(scored, LABEL, "score").select("ks").scalar()
    test_auc = metrics.auc(scored, LABEL, "score").select("auc").scalar()
    coefs = dict(zip(chosen, lr.coefficients.toArray().tolist()))
    steps = {f: (s, k) for s, f, k in path}
    rows = [(steps.get(f, (i + 1, None))[0], f, steps.get(f, (None, None))[1], float(coefs[f]))
            for i, f in enumerate(chosen)]
    base = spark.createDataFrame(rows, "step int, feature string, train_ks double, coefficient double")
    return base.select("*", test_ks.alias("test_ks"), test_auc.alias("test_auc"))


# --- check SQL (DuckDB) -------------------------------------------------------------

def _bins_sql(source: str, numeric: list[str], text: list[str]) -> str:
    """Per (feature, bin): kind, value, bad and good counts, over ``source`` (a query with TARGET)."""
    num_cols = ", ".join(f"{c}::DOUBLE AS {c}" for c in numeric)
    parts = [f"""
num_w AS (SELECT TARGET, {num_cols} FROM src),
num AS (FROM num_w UNPIVOT INCLUDE NULLS (value FOR feature IN ({', '.join(numeric)}))),
nd AS (SELECT feature, count(DISTINCT value) AS d, count(value) AS n FROM num GROUP BY feature),
nb AS (SELECT num.feature, TARGET,
         CASE WHEN value IS NULL THEN 'null' WHEN nd.d <= 10 THEN 'value' ELSE 'rank' END AS bin_kind,
         CASE WHEN value IS NULL THEN NULL WHEN nd.d <= 10 THEN value
              ELSE ((10 * (rank() OVER (PARTITION BY num.feature, value IS NULL ORDER BY value) - 1)) // nd.n)::DOUBLE
         END AS bin_value, NULL::VARCHAR AS bin_text
       FROM num JOIN nd ON nd.feature = num.feature)"""]
    union = "SELECT * FROM nb"
    if text:
        parts.append(f"""
txt_w AS (SELECT TARGET, {', '.join(text)} FROM src),
txt AS (FROM txt_w UNPIVOT INCLUDE NULLS (value FOR feature IN ({', '.join(text)}))),
tb AS (SELECT feature, TARGET, CASE WHEN value IS NULL THEN 'null' ELSE 'value' END AS bin_kind,
         NULL::DOUBLE AS bin_value, value AS bin_text FROM txt)""")
        union += " UNION ALL SELECT * FROM tb"
    return f"""
WITH src AS ({source}),{','.join(parts)},
bins AS (SELECT feature, bin_kind, bin_value, bin_text, count(*) FILTER (WHERE TARGET = 1) AS bad,
           count(*) FILTER (WHERE TARGET = 0) AS good FROM ({union}) GROUP BY ALL),
tot AS (SELECT count(*) FILTER (WHERE TARGET = 1) AS B, count(*) FILTER (WHERE TARGET = 0) AS G FROM src),
w AS (SELECT bins.*, greatest(bad, 1)::DOUBLE / tot.B AS b, greatest(good, 1)::DOUBLE / tot.G AS g
      FROM bins, tot)
"""


_APP_NUMERIC = ["CNT_CHILDREN", "AMT_INCOME_TOTAL", "AMT_CREDIT", "AMT_ANNUITY", "AMT_GOODS_PRICE", "DAYS_BIRTH",
                "DAYS_EMPLOYED", "DAYS_REGISTRATION", "DAYS_ID_PUBLISH", "OWN_CAR_AGE", "CNT_FAM_MEMBERS",
                "REGION_RATING_CLIENT", "EXT_SOURCE_1", "EXT_SOURCE_2", "EXT_SOURCE_3", "DAYS_LAST_PHONE_CHANGE",
                "FLAG_DOCUMENT_3", "FLAG_DOCUMENT_12", "AMT_REQ_CREDIT_BUREAU_YEAR"]
_APP_TEXT = ["NAME_CONTRACT_TYPE", "CODE_GENDER", "FLAG_OWN_CAR", "FLAG_OWN_REALTY", "NAME_TYPE_SUITE",
             "NAME_INCOME_TYPE", "NAME_EDUCATION_TYPE", "NAME_FAMILY_STATUS", "NAME_HOUSING_TYPE", "OCCUPATION_TYPE",
             "ORGANIZATION_TYPE"]


def _nan_free_application() -> str:
    from riskframe.plans.credit import nan_free

    return nan_free("application")


INFORMATION_VALUE_SQL = _bins_sql(_nan_free_application(), _APP_NUMERIC, _APP_TEXT) + """
, iv AS (SELECT feature, sum((b - g) * ln(b / g)) AS iv FROM w GROUP BY feature)
SELECT feature, iv, row_number() OVER (ORDER BY iv DESC, feature)::INTEGER AS rank FROM iv
"""

TOP_BOTTOM_IV_SQL = f"""
WITH v AS ({INFORMATION_VALUE_SQL})
SELECT 'top' AS "end", row_number() OVER (ORDER BY iv DESC, feature)::INTEGER AS rank, feature, iv FROM v
QUALIFY rank <= 10
UNION ALL
SELECT 'bottom', row_number() OVER (ORDER BY iv ASC, feature)::INTEGER, feature, iv FROM v
QUALIFY row_number() OVER (ORDER BY iv ASC, feature) <= 10
"""


def _crafted_train_sql() -> str:
    from riskframe.plans.credit import APPLICANT_CRAFTED_FEATURES_SQL

    return f"""
SELECT * FROM ({APPLICANT_CRAFTED_FEATURES_SQL}) c
WHERE ('0x' || substr(md5('42:' || c.SK_ID_CURR::VARCHAR), 1, 8))::UBIGINT / 4294967296.0 >= 0.3
"""


def _crafted_columns() -> list[str]:
    from riskframe.plans.credit import CRAFTED_COLUMNS

    return list(CRAFTED_COLUMNS)


WOE_TABLE_SQL = _bins_sql(_crafted_train_sql(), _crafted_columns(), []) + """
SELECT feature, bin_kind, bin_value, bad, good, ln(b / g) AS woe FROM w
"""

DROP_LOW_IV_SQL = _bins_sql(_crafted_train_sql(), _crafted_columns(), []) + """
, iv AS (SELECT feature, sum((b - g) * ln(b / g)) AS iv FROM w GROUP BY feature)
SELECT feature, iv, iv >= 0.02 AS kept FROM iv
"""

DROP_SPARSE_COLUMNS_SQL = f"""
WITH t AS ({_crafted_train_sql()}),
w AS (SELECT {', '.join(f'{c}::DOUBLE AS {c}' for c in _crafted_columns())} FROM t),
u AS (FROM w UNPIVOT INCLUDE NULLS (value FOR feature IN ({', '.join(_crafted_columns())})))
SELECT feature, avg(CASE WHEN value IS NULL THEN 1.0 ELSE 0.0 END) AS missing_share,
  NOT (avg(CASE WHEN value IS NULL THEN 1.0 ELSE 0.0 END) > 0.5) AS kept
FROM u GROUP BY feature
"""


def _woe_transform_sql() -> str:
    from riskframe.plans.credit import APPLICANT_CRAFTED_FEATURES_SQL

    cols = _crafted_columns()
    as_double = ", ".join(f"{c}::DOUBLE AS {c}" for c in cols)
    in_list = ", ".join(cols)
    u = "('0x' || substr(md5('42:' || c.SK_ID_CURR::VARCHAR), 1, 8))::UBIGINT / 4294967296.0"
    return f"""
WITH c AS ({APPLICANT_CRAFTED_FEATURES_SQL}),
train AS (SELECT * FROM c WHERE {u} >= 0.3),
test AS (SELECT * FROM c WHERE {u} < 0.3),
trw AS (SELECT {as_double} FROM train),
tl AS (FROM trw UNPIVOT (value FOR feature IN ({in_list}))),
nd AS (SELECT feature, count(DISTINCT value) AS d, count(value) AS n FROM tl GROUP BY feature),
wt AS ({WOE_TABLE_SQL}),
tew AS (SELECT SK_ID_CURR, TARGET, {as_double} FROM test),
te AS (FROM tew UNPIVOT INCLUDE NULLS (value FOR feature IN ({in_list}))),
b AS (SELECT te.SK_ID_CURR, te.TARGET, te.feature,
        CASE WHEN te.value IS NULL THEN 'null' WHEN coalesce(nd.d, 0) <= 10 THEN 'value' ELSE 'rank' END AS kind,
        CASE WHEN te.value IS NULL THEN NULL WHEN coalesce(nd.d, 0) <= 10 THEN te.value
             ELSE least(9, (10 * (SELECT count(*) FROM tl WHERE tl.feature = te.feature AND tl.value < te.value))
                           // nd.n)::DOUBLE END AS bv
      FROM te LEFT JOIN nd ON nd.feature = te.feature)
SELECT b.SK_ID_CURR, b.TARGET, b.feature, coalesce(wt.woe, 0.0) AS woe
FROM b LEFT JOIN wt ON wt.feature = b.feature AND wt.bin_kind = b.kind AND wt.bin_value IS NOT DISTINCT FROM b.bv
"""


WOE_TRANSFORM_SQL = _woe_transform_sql()
