"""The anomaly model workflow over exported KPI examples: ingest and split,
profile and validate, fit features, train, evaluate, validate and publish."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corescope.operators import features as fx
from corescope.operators import models, validation
from corescope.sources.tables import load_table, materialize, scratch_dir


def _examples(spark, base):
    return load_table(spark, base, "kpi_examples")


def _split(spark, base):
    return fx.with_split(_examples(spark, base))


def write_examples_by_split(examples_split: DataFrame, path: str) -> None:
    """Store train and eval examples as separate folders (split=train, split=eval)."""
    examples_split.write.mode("overwrite").partitionBy("split").parquet(path)


def training_examples_ingest(spark: SparkSession, base: str) -> DataFrame:
    """Example rows with their repeatable train/eval split, stored as a folder for each."""
    path = scratch_dir(spark, "examples")
    write_examples_by_split(_split(spark, base), path)
    return spark.read.parquet(path)


def split_examples(spark: SparkSession, base: str) -> DataFrame:
    return fx.split_examples(_examples(spark, base))


def hash_sample(spark: SparkSession, base: str, rate: float = 0.1) -> DataFrame:
    return fx.hash_sample(_examples(spark, base), rate)


def calendar_features(spark: SparkSession, base: str) -> DataFrame:
    return fx.calendar_features(_examples(spark, base))


def query_examples(spark: SparkSession, base: str, rate: float = 0.1) -> DataFrame:
    return fx.query_examples(_examples(spark, base), rate)


def fill_missing(spark: SparkSession, base: str) -> DataFrame:
    return fx.fill_missing(_examples(spark, base))


def ratio_label(spark: SparkSession, base: str, ratio: float = 0.2) -> DataFrame:
    f = fx.fill_missing(_examples(spark, base), ["attempts", "failures"])
    return f.select("example_id", fx.ratio_label(F.col("failures"), F.col("attempts"), ratio).alias("label"))


def one_hot(spark: SparkSession, base: str, size: int = 24) -> DataFrame:
    f = fx.fill_missing(_examples(spark, base))
    return f.select("example_id", fx.one_hot(F.col("hour"), size).alias("hour_xf"))


def fitted_transform(spark: SparkSession, base: str) -> fx.FeatureTransform:
    """Feature constants fitted on the train split."""
    return fx.FeatureTransform.fit(_split(spark, base).where(F.col("split") == "train"))


def z_score(spark: SparkSession, base: str) -> DataFrame:
    return fx.z_score(_split(spark, base), fitted_transform(spark, base))


def quantile_buckets(spark: SparkSession, base: str) -> DataFrame:
    return fx.quantile_buckets(_split(spark, base), fitted_transform(spark, base))


def vocabulary_index(spark: SparkSession, base: str) -> DataFrame:
    return fx.vocabulary_index(_split(spark, base), fitted_transform(spark, base))


FIT_COLUMNS = [
    "example_id", "split", "cpu_cores_xf", "mem_mb_xf", "rx_errors_xf", "rx_mbps_xf", "container_xf",
    "slice_xf", "hour_xf", "label",
]


def fit_features(spark: SparkSession, base: str) -> DataFrame:
    """Every example transformed with constants fitted on train; the fitted
    transform is saved for training and scoring."""
    t = fitted_transform(spark, base)
    t.save(spark, scratch_dir(spark, "feature-transform"))
    return t.transform(_split(spark, base), keep=("example_id", "split")).select(*FIT_COLUMNS)


def _trained(spark, base, kind: str):
    ex = _split(spark, base)
    t = fx.FeatureTransform.fit(ex.where(F.col("split") == "train"))
    train = t.transform(ex.where(F.col("split") == "train"), keep=("example_id",))
    trained = models.train_linear(train, t) if kind == "linear" else models.train_network(train, t)
    path = scratch_dir(spark, f"model-{kind}")
    trained.save(spark, path)
    return trained, path, ex


def saved_linear_model(spark: SparkSession, base: str) -> str:
    """Folder of the logistic model trained on the stored examples, saved with its transform."""
    return _trained(spark, base, "linear")[1]


def _eval_predictions(trained: models.TrainedModel, ex: DataFrame) -> DataFrame:
    scored = trained.score(ex.where(F.col("split") == "eval"), keep=("example_id", "container"))
    return models.predictions(scored)


def train_linear(spark: SparkSession, base: str) -> DataFrame:
    """Logistic model: eval rows with probability and prediction."""
    trained, _, ex = _trained(spark, base, "linear")
    return _eval_predictions(trained, ex).select("example_id", "probability", "prediction")


def train_network(spark: SparkSession, base: str) -> DataFrame:
    """Two-hidden-layer network: eval rows with probability and prediction."""
    trained, _, ex = _trained(spark, base, "network")
    return _eval_predictions(trained, ex).select("example_id", "probability", "prediction")


def score_examples(spark: SparkSession, base: str) -> DataFrame:
    """Raw example rows scored with a saved transform and model, loaded back."""
    _, path, _ = _trained(spark, base, "linear")
    loaded = models.TrainedModel.load(spark, path)
    raw = _examples(spark, base).drop("attempts", "failures")
    return loaded.score(raw).select("example_id", "probability")


def evaluate_accuracy(spark: SparkSession, base: str) -> DataFrame:
    """Eval accuracy of the logistic model, overall and per container, stored with the model."""
    trained, path, ex = _trained(spark, base, "linear")
    models.evaluate_accuracy(_eval_predictions(trained, ex)).write.parquet(path + "/evaluation")
    return spark.read.parquet(path + "/evaluation")


def validate_model(spark: SparkSession, base: str, publish: str | None = None) -> DataFrame:
    """Candidate (network) against baseline (logistic) on the eval rows; the
    candidate is saved to ``publish`` only when it passes."""
    candidate, _, ex = _trained(spark, base, "network")
    baseline, _, _ = _trained(spark, base, "linear")
    a_c = models.accuracy(_eval_predictions(candidate, ex))
    a_b = models.accuracy(_eval_predictions(baseline, ex))
    ok = models.passes(a_c, a_b)
    if ok:
        candidate.save(spark, publish or scratch_dir(spark, "published"))
    return spark.createDataFrame([(a_c, a_b, ok)], "candidate_accuracy double, baseline_accuracy double, passed boolean")


def profile_examples(spark: SparkSession, base: str) -> DataFrame:
    """The stored statistics per split and column of the examples."""
    return materialize(validation.profile(_split(spark, base), fx.KPI_COLUMNS), "statistics")


def compare_profiles(spark: SparkSession, base: str) -> DataFrame:
    return validation.compare_profiles(profile_examples(spark, base))


def infer_expectations(spark: SparkSession, base: str) -> DataFrame:
    """The stored expectations that the train split sets for other data."""
    train = _split(spark, base).where(F.col("split") == "train")
    return materialize(validation.infer_expectations(train, fx.KPI_COLUMNS), "expectations")


def validate_examples(spark: SparkSession, base: str) -> DataFrame:
    """Anomalies of the eval split against the stored expectations."""
    evals = _split(spark, base).where(F.col("split") == "eval").drop("split")
    return validation.validate_examples(evals, infer_expectations(spark, base))


def anomaly_model_workflow(spark: SparkSession, base: str) -> DataFrame:
    """The whole workflow; one row per step with its headline figure."""
    work = scratch_dir(spark, "workflow")
    ex = _split(spark, base)
    write_examples_by_split(ex, work + "/examples")
    stored = spark.read.parquet(work + "/examples")
    train = stored.where(F.col("split") == "train")
    evals = stored.where(F.col("split") == "eval")
    prof = validation.profile(stored, fx.KPI_COLUMNS)
    prof.write.parquet(work + "/statistics")
    exp = validation.infer_expectations(train, fx.KPI_COLUMNS)
    exp.write.parquet(work + "/expectations")
    anomalies = validation.validate_examples(evals.drop("split"), exp)
    t = fx.FeatureTransform.fit(train)
    t.save(spark, work + "/transform")
    trained = models.train_linear(t.transform(train), t)
    preds = models.predictions(trained.score(evals, keep=("example_id", "container")))
    metrics = models.evaluate_accuracy(preds)
    metrics.write.parquet(work + "/evaluation")
    acc = models.accuracy(preds)
    ok = models.passes(acc, None)
    if ok:
        trained.save(spark, work + "/published")
    rows = [
        ("ingest", "train_rows", float(train.count())),
        ("ingest", "eval_rows", float(evals.count())),
        ("validate", "anomalies", float(anomalies.count())),
        ("evaluate", "accuracy", acc),
        ("publish", "passed", 1.0 if ok else 0.0),
    ]
    return spark.createDataFrame(rows, "step string, metric string, value double")
