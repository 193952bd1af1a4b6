"""Model jobs: split, weight-of-evidence input, five learners, folds, stacking, SHAP.

Input for every model: the numeric applicant columns plus the crafted
features, one row per applicant, split 70/30 by a seeded hash of the id.
Weight of evidence is fitted on the training rows only and applied to both
sides, so no test row influences fitting.  Fitted encoders and models are
written below the session's shared folder.
"""

from __future__ import annotations

from concurrent.futures import ThreadPoolExecutor
from dataclasses import dataclass

from pyspark.ml.classification import (GBTClassificationModel, LogisticRegressionModel,
                                       RandomForestClassificationModel)
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from riskframe.functions.expressions import split_fraction
from riskframe.operators import cleaning, explain, metrics, models
from riskframe.operators.ordering import running_totals
from riskframe.operators.woe import WoeModel, fit_woe
from riskframe.plans.credit import save_crafted_features
from riskframe.session import work_path
from riskframe.sources.tables import KEY, LABEL, load_credit_tables, numeric_columns

SEED = 42
TEST_SHARE = 0.3
# Rows per partition of the encoded training table; iterative fits pay a task per partition per pass.
ROWS_PER_PARTITION = 100_000
LEARNERS = ("adaboost", "random_forest", "logistic", "extra_trees", "gbt")
# Fits that run at once at most: most steps of a fit are too small to fill a cluster.
FITS_AT_ONCE = 12
# Learners of many short steps, which take longest and so are begun first.
LONG_FITS = ("gbt", "adaboost")


def with_split(df: DataFrame, seed: int = SEED, test_share: float = TEST_SHARE) -> DataFrame:
    """Adds ``u`` (seeded hash fraction of the id) and ``split`` ('test' when u < share)."""
    u = split_fraction(KEY, seed)
    return df.select("*", u.alias("u")).select(
        "*", F.when(F.col("u") < F.lit(test_share), F.lit("test")).otherwise(F.lit("train")).alias("split"))


def train_test_split(spark: SparkSession, data_dir: str) -> DataFrame:
    app = load_credit_tables(spark, data_dir, ("application",))["application"]
    return with_split(app.select(KEY, LABEL)).select(KEY, LABEL, "split")


def model_input(spark: SparkSession, data_dir: str) -> tuple[DataFrame, list[str]]:
    """Applicant numeric columns and the saved crafted features, with the split; returns (frame, features)."""
    app = cleaning.clean_application(load_credit_tables(spark, data_dir, ("application",))["application"])
    app_num = numeric_columns(app, exclude=(KEY, LABEL))
    crafted = spark.read.parquet(save_crafted_features(spark, data_dir))
    crafted_cols = [c for c in crafted.columns if c not in (KEY, LABEL) and c not in app_num]
    frame = app.select(KEY, *app_num).join(crafted, KEY, "inner")
    frame = with_split(frame.select(KEY, LABEL, *app_num, *crafted_cols))
    return frame, app_num + crafted_cols


@dataclass
class CreditModel:
    """A fitted classifier with the encoding it was fitted on; scores applicants as they are."""

    learner: str
    features: list[str]
    woe: WoeModel
    classifier: object

    def score(self, applicants: DataFrame) -> DataFrame:
        """Score and prediction of every applicant, with its id and, where known, its label."""
        return self.score_encoded(self.woe.transform(applicants, self.features))

    def score_encoded(self, encoded: DataFrame) -> DataFrame:
        keys = [c for c in (KEY, LABEL) if c in encoded.columns]
        if isinstance(self.classifier, models.AdaBoostModel):
            return self.classifier.score(encoded, keys)
        return models.score_with(self.classifier, models.assemble(encoded, self.features), keys)

    def save(self, spark: SparkSession, path: str) -> str:
        """Write encoding, feature order and classifier into one folder."""
        self.woe.save(spark, f"{path}/encoding")
        about = [(self.learner, self.features)]
        spark.createDataFrame(about, "learner string, features array<string>").coalesce(1).write.json(f"{path}/about")
        if isinstance(self.classifier, models.AdaBoostModel):
            self.classifier.save(spark, f"{path}/classifier")
        else:
            self.classifier.write().save(f"{path}/classifier")
        return path

    @staticmethod
    def load(spark: SparkSession, path: str) -> CreditModel:
        about = spark.read.schema("learner string, features array<string>").json(f"{path}/about").first()
        if about["learner"] == "adaboost":
            classifier = models.AdaBoostModel.load(spark, f"{path}/classifier")
        else:
            kind = {"logistic": LogisticRegressionModel, "random_forest": RandomForestClassificationModel,
                    "extra_trees": RandomForestClassificationModel}.get(about["learner"], GBTClassificationModel)
            classifier = kind.load(f"{path}/classifier")
        return CreditModel(about["learner"], list(about["features"]), WoeModel.load(spark, f"{path}/encoding"), classifier)


@dataclass
class Prepared:
    raw: DataFrame
    train: DataFrame
    test: DataFrame
    features: list[str]
    woe: WoeModel


def prepare(spark: SparkSession, data_dir: str) -> Prepared:
    """Split, fit WOE on train, and encode both sides."""
    return encode_split(*model_input(spark, data_dir))


def encode_split(frame: DataFrame, feats: list[str]) -> Prepared:
    """Fit WOE on the train rows of a split table and encode all its rows."""
    # checkpoint(): the fits below read a short, reliable lineage instead of the whole feature plan
    frame = frame.checkpoint()
    train_raw = frame.where(F.col("split") == "train")
    woe, _ = fit_woe(train_raw, feats, LABEL)
    rows = frame.count()
    parts = max(1, -(-rows // ROWS_PER_PARTITION))
    encoded = woe.transform(frame, feats).repartition(parts, KEY).checkpoint()
    return Prepared(frame, encoded.where(F.col("split") == "train"), encoded.where(F.col("split") == "test"),
                    feats, woe)


def fit_learner(name: str, train: DataFrame, feats: list[str], woe: WoeModel, rows: int | None = None,
                seed: int = SEED) -> CreditModel:
    """Fit one named learner on encoded training rows."""
    if name == "adaboost":
        return CreditModel(name, feats, woe, models.fit_adaboost(train, feats, LABEL, rounds=50))
    if name == "random_forest":
        est = models.random_forest(seed=seed)
    elif name == "extra_trees":
        est = models.extra_trees(seed=seed)
    elif name == "logistic":
        est = models.logistic(rows if rows is not None else train.count())
    elif name == "gbt":
        est = models.gbt(max_iter=50, max_depth=6, step=0.05, subsample=0.5, seed=seed)
    elif name == "gbt_default":
        est = models.gbt(max_iter=100, max_depth=3, step=0.1, seed=seed)
    else:
        raise ValueError(name)
    return CreditModel(name, feats, woe, est.fit(models.assemble(train, feats)))


def _single_model(spark: SparkSession, data_dir: str, name: str) -> DataFrame:
    """Fit a learner, save it with its encoding, and score the test applicants."""
    p = prepare(spark, data_dir)
    model = fit_learner(name, p.train, p.features, p.woe)
    model.save(spark, work_path(spark, f"model_{name}"))
    return model.score_encoded(p.test)


def gbt_default_model(spark: SparkSession, data_dir: str) -> DataFrame:
    """100 trees of depth 3, learning rate 0.1; test applicants scored."""
    return _single_model(spark, data_dir, "gbt_default")


def train_default_model(spark: SparkSession, data_dir: str) -> str:
    """Fit the default model, save it with its encoding and return its folder."""
    p = prepare(spark, data_dir)
    return fit_learner("gbt_default", p.train, p.features, p.woe).save(spark, work_path(spark, "model_gbt_default"))


def score_new_applicants(spark: SparkSession, data_dir: str, model_path: str) -> DataFrame:
    """Score the held-out applicants with a saved model; nothing is fitted and no label is read."""
    frame, _ = model_input(spark, data_dir)
    return CreditModel.load(spark, model_path).score(frame.where(F.col("split") == "test").drop(LABEL))


def random_forest_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_model(spark, data_dir, "random_forest")


def logistic_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_model(spark, data_dir, "logistic")


def adaboost_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_model(spark, data_dir, "adaboost")


def extra_trees_model(spark: SparkSession, data_dir: str) -> DataFrame:
    return _single_model(spark, data_dir, "extra_trees")


def evaluate_scores(scores: DataFrame) -> DataFrame:
    """Accuracy, precision, recall, AUC and KS of a (TARGET, score, prediction) table."""
    cls = metrics.classification_metrics(scores, LABEL, "prediction")
    a = metrics.auc(scores, LABEL, "score").select("auc").scalar()
    ks = metrics.ks_statistic(scores, LABEL, "score")
    return cls.select(F.col("rows").alias("test_rows"), "accuracy", "precision", "recall", a.alias("auc"),
                      ks.select("ks").scalar().alias("ks"), ks.select("threshold").scalar().alias("ks_threshold"))


def model_train_evaluate(spark: SparkSession, data_dir: str) -> DataFrame:
    """Fit the default GBT, write its test scores as a typed table, report held-out metrics."""
    p = prepare(spark, data_dir)
    model = fit_learner("gbt_default", p.train, p.features, p.woe)
    model.save(spark, work_path(spark, "model_gbt_default"))
    path = work_path(spark, "test_scores")
    model.score_encoded(p.test).write.parquet(path)
    return evaluate_scores(spark.read.parquet(path))


def assign_folds(train: DataFrame, k: int = 5) -> DataFrame:
    """Stratified folds: within each label, order by (u, id) and cut into k
    consecutive groups whose sizes differ by at most one, lower folds larger."""
    ranked = running_totals(train.select(KEY, LABEL, "u", F.lit(1).alias("one")), "u", ["one"],
                            group_cols=[LABEL], tie_cols=[KEY], prefix="pos_")
    sizes = train.groupBy(LABEL).agg(F.count(F.lit(1)).alias("_n"))
    r = ranked.join(F.broadcast(sizes), LABEL)
    p = F.col("pos_one") - 1
    q = F.floor(F.col("_n") / k)
    rem = F.col("_n") - q * k
    big = rem * (q + 1)
    fold = F.when(p < big, F.floor(p / (q + 1)) + 1).otherwise(rem + F.floor((p - big) / q) + 1)
    return r.select(KEY, LABEL, fold.cast("int").alias("fold"))


def stratified_folds(spark: SparkSession, data_dir: str) -> DataFrame:
    split = with_split(load_credit_tables(spark, data_dir, ("application",))["application"].select(KEY, LABEL))
    return assign_folds(split.where(F.col("split") == "train"))


def fit_threads(spark: SparkSession) -> ThreadPoolExecutor:
    """Threads that run Spark jobs at the same time, one for each core up to a limit."""
    return ThreadPoolExecutor(min(FITS_AT_ONCE, spark.sparkContext.defaultParallelism))


def out_of_fold(p: Prepared, learners=LEARNERS, k: int = 5) -> tuple[DataFrame, dict]:
    """Held-out scores for train rows and fold-averaged scores for test rows, per learner.

    Returns (scores, fitted) where scores is ``(SK_ID_CURR, split, learner, score)``.
    Each fold has an encoding of its own, fitted without the fold's rows.  Fits run
    concurrently from driver threads, each a distributed job.
    """
    spark = p.train.sparkSession
    folds = assign_folds(p.train, k).select(KEY, "fold")
    raw = p.raw.join(folds, KEY, "left").checkpoint()  # test rows have no fold
    rows_per_fold = {r["fold"]: r["n"] for r in folds.groupBy("fold").agg(F.count(F.lit(1)).alias("n")).collect()}
    parts = -(-raw.count() // ROWS_PER_PARTITION) or 1

    def encode(f):
        woe, _ = fit_woe(raw.where(F.col("fold") != f), p.features, LABEL)
        return woe, woe.transform(raw, p.features).repartition(parts, KEY).checkpoint()

    jobs = [(name, f) for name in learners for f in range(1, k + 1)]

    def run(job):
        name, f = job
        woe, rows = encoded[f - 1]
        fit_rows = sum(n for g, n in rows_per_fold.items() if g != f)
        model = fit_learner(name, rows.where(F.col("fold") != f), p.features, woe, rows=fit_rows)
        held = model.score_encoded(rows.where(F.col("fold") == f)).select(
            KEY, F.lit("train").alias("split"), F.lit(name).alias("learner"), "score")
        test = model.score_encoded(rows.where(F.col("split") == "test")).select(
            KEY, F.lit("test").alias("split"), F.lit(name).alias("learner"), "score", F.lit(f).alias("fold"))
        return job, held, test, model

    with fit_threads(spark) as pool:
        encoded = list(pool.map(encode, range(1, k + 1)))
        running = {job: pool.submit(run, job) for job in sorted(jobs, key=lambda job: job[0] not in LONG_FITS)}
        results = [running[job].result() for job in jobs]
    held_parts = [r[1] for r in results]
    test_parts = [r[2] for r in results]
    held = held_parts[0]
    for h in held_parts[1:]:
        held = held.unionByName(h)
    test = test_parts[0]
    for t in test_parts[1:]:
        test = test.unionByName(t)
    test_mean = test.groupBy(KEY, "split", "learner").agg(F.avg("score").alias("score"))
    scores = held.unionByName(test_mean)
    path = work_path(spark, "oof_scores")
    scores.write.parquet(path)
    fitted = {r[0]: r[3] for r in results}
    return spark.read.parquet(path), fitted


def out_of_fold_predictions(spark: SparkSession, data_dir: str) -> DataFrame:
    """Out-of-fold scores; the test AUC per learner is written next to them as a report."""
    p = prepare(spark, data_dir)
    scores, _ = out_of_fold(p)
    labels = p.train.select(KEY, LABEL).unionByName(p.test.select(KEY, LABEL))
    learner_test_auc(scores, labels).write.parquet(work_path(spark, "oof_test_auc"))
    return scores


def learner_test_auc(scores: DataFrame, labels: DataFrame) -> DataFrame:
    """Test AUC per learner from out-of-fold scores."""
    rows = scores.where(F.col("split") == "test").join(labels.select(KEY, LABEL), KEY)
    out = None
    for name in LEARNERS:
        part = metrics.auc(rows.where(F.col("learner") == name), LABEL, "score").select(
            F.lit(name).alias("learner"), "auc")
        out = part if out is None else out.unionByName(part)
    return out


def fit_stack(p: Prepared, scores: DataFrame, fitted: dict) -> DataFrame:
    """Meta GBT (30 trees, depth 6, rate 0.02, subsample 0.5) on the learners' scores; saved
    with the fold models.  Returns the scored test applicants."""
    spark = scores.sparkSession
    learners = list(dict.fromkeys(name for name, _ in fitted))
    wide = scores.groupBy(KEY, "split").pivot("learner", learners).agg(F.first("score"))
    labels = p.train.select(KEY, LABEL).unionByName(p.test.select(KEY, LABEL))
    wide = wide.join(labels, KEY)
    meta = models.gbt(max_iter=30, max_depth=6, step=0.02, subsample=0.5, seed=SEED).fit(
        models.assemble(wide.where(F.col("split") == "train"), learners))
    base = work_path(spark, "stack")
    meta.write().save(f"{base}/meta")
    with fit_threads(spark) as pool:
        list(pool.map(lambda item: item[1].save(spark, f"{base}/folds/{item[0][0]}_{item[0][1]}"), fitted.items()))
    return models.score_with(meta, models.assemble(wide.where(F.col("split") == "test"), learners), [KEY, LABEL])


def stacked_model(spark: SparkSession, data_dir: str) -> DataFrame:
    p = prepare(spark, data_dir)
    return fit_stack(p, *out_of_fold(p))


def compare_models(p: Prepared, learners=LEARNERS, k: int = 5) -> DataFrame:
    """AUC and KS of the single default model, the base learners and the stack on the test applicants."""
    with ThreadPoolExecutor(1) as beside:
        fitting = beside.submit(fit_learner, "gbt_default", p.train, p.features, p.woe)
        scores, fitted = out_of_fold(p, learners, k)
        single = fitting.result().score_encoded(p.test)
    base = scores.where(F.col("split") == "test").join(p.test.select(KEY, LABEL), KEY)
    held = base.select(F.col("learner").alias("model"), LABEL, "score")
    for name, scored in (("single", single), ("stack", fit_stack(p, scores, fitted))):
        held = held.union(scored.select(F.lit(name), LABEL, "score"))
    path = work_path(p.train.sparkSession, "compared_scores")
    held.write.parquet(path)
    judged = metrics.ranking_quality(p.train.sparkSession.read.parquet(path), "model", LABEL)
    order = Window.orderBy(F.desc_nulls_last("auc"), "model")  # a row for each model
    return judged.select("model", F.lit(p.test.count()).cast("bigint").alias("test_rows"), "auc", "ks", F.row_number().over(order).alias("rank"))


def model_comparison(spark: SparkSession, data_dir: str) -> DataFrame:
    return compare_models(prepare(spark, data_dir))


def _gbt_trees(spark: SparkSession, data_dir: str) -> tuple[Prepared, CreditModel, list[dict]]:
    p = prepare(spark, data_dir)
    model = fit_learner("gbt_default", p.train, p.features, p.woe)
    return p, model, explain.gbt_trees(spark, model.classifier, work_path(spark, "model_gbt_default"))


def _gbt_shap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contributions of every train applicant, saved so that later steps don't compute them again."""
    p, _, trees = _gbt_trees(spark, data_dir)
    path = work_path(spark, "contributions")
    explain.shap_values(p.train, trees, p.features, KEY).write.parquet(path)
    return spark.read.parquet(path)


def shap_log_odds(spark: SparkSession, data_dir: str) -> DataFrame:
    """Contributions beside the log-odds they add up to, and the base they start from."""
    p, model, trees = _gbt_trees(spark, data_dir)
    log_odds = model.score_encoded(p.train).select(KEY, F.ln(F.col("score") / (1 - F.col("score"))).alias("log_odds"))
    return (explain.shap_values(p.train, trees, p.features, KEY).join(log_odds, KEY)
            .select(KEY, "feature", F.col("shap").alias("contribution"), "base", "log_odds"))


def shap_interaction_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    p, _, trees = _gbt_trees(spark, data_dir)
    return explain.interaction_summary(p.train, trees, p.features)


def shap_values(spark: SparkSession, data_dir: str) -> DataFrame:
    return _gbt_shap(spark, data_dir)


def shap_importance(spark: SparkSession, data_dir: str) -> DataFrame:
    return explain.shap_importance(_gbt_shap(spark, data_dir))


def shap_summary(spark: SparkSession, data_dir: str) -> DataFrame:
    return explain.shap_summary(_gbt_shap(spark, data_dir))


# --- check SQL (DuckDB) -------------------------------------------------------------

TRAIN_TEST_SPLIT_SQL = """
WITH u AS (SELECT SK_ID_CURR, TARGET,
             ('0x' || substr(md5('42:' || SK_ID_CURR::VARCHAR), 1, 8))::UBIGINT / 4294967296.0 AS u
           FROM application)
SELECT SK_ID_CURR, TARGET, CASE WHEN u < 0.3 THEN 'test' ELSE 'train' END AS split FROM u
"""

STRATIFIED_FOLDS_SQL = """
WITH u AS (SELECT SK_ID_CURR, TARGET,
             ('0x' || substr(md5('42:' || SK_ID_CURR::VARCHAR), 1, 8))::UBIGINT / 4294967296.0 AS u
           FROM application)
SELECT SK_ID_CURR, TARGET, ntile(5) OVER (PARTITION BY TARGET ORDER BY u, SK_ID_CURR)::INTEGER AS fold
FROM u WHERE u >= 0.3
"""
