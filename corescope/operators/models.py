"""Degraded-service classifiers on the transformed features (Spark MLlib).

The feature vector concatenates the standardised dense features (NaN as 0,
the train mean), one indicator per quantile bucket, per vocabulary slot and
per category slot, so categorical features enter as indicators. Vectors are
sparse: a row stores one entry for each feature, however large the vocabularies.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.ml.classification import (
    LogisticRegression,
    LogisticRegressionModel,
    MultilayerPerceptronClassificationModel,
    MultilayerPerceptronClassifier,
)
from pyspark.ml.feature import OneHotEncoder, VectorAssembler
from pyspark.ml.functions import vector_to_array
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corescope.operators.features import FeatureTransform

PASS_MARK = 0.6
TOLERANCE = 1e-10


def indicator_slots(t: FeatureTransform) -> list[tuple[Column, int]]:
    """Slot and number of slots of each feature that enters as indicators."""
    s = t.spec
    category = F.array_position(s.category + "_xf", F.lit(1.0)) - 1
    return [
        (F.col(s.bucketed + "_xf"), len(t.boundaries) + 1), *[(F.col(c + "_xf"), t.vocab_size(c)) for c in s.vocab], (category, s.category_size)
    ]


def with_features(transformed: DataFrame, t: FeatureTransform) -> DataFrame:
    """``transformed`` with the vector ``features``. An unknown or impossible slot counts as slot 0."""
    dense = [F.coalesce(F.nanvl(F.col(c + "_xf").cast("double"), F.lit(0.0)), F.lit(0.0)).alias(f"_dense{i}") for i, c in enumerate(t.spec.dense)]
    slots = []
    for i, (slot, size) in enumerate(indicator_slots(t)):
        # the stated size spares the encoder a pass over the rows
        size_known = {"ml_attr": {"type": "nominal", "num_vals": size}}
        slots.append(F.when((slot >= 0) & (slot < size), slot).otherwise(0).cast("double").alias(f"_slot{i}", metadata=size_known))
    rows = transformed.select("*", *dense, *slots)
    names = [f"_slot{i}" for i in range(len(slots))]
    hot = [f"_hot{i}" for i in range(len(slots))]
    encoded = OneHotEncoder(inputCols=names, outputCols=hot, dropLast=False).fit(rows).transform(rows)
    vectors = VectorAssembler(inputCols=[f"_dense{i}" for i in range(len(dense))] + hot, outputCol="features").transform(encoded)
    return vectors.select(*transformed.columns, "features")


def feature_count(t: FeatureTransform) -> int:
    s = t.spec
    return len(s.dense) + len(t.boundaries) + 1 + sum(t.vocab_size(c) for c in s.vocab) + s.category_size


@dataclass
class TrainedModel:
    """A fitted transform and the classifier trained on its output."""

    transform: FeatureTransform
    model: object
    kind: str

    def score(self, examples: DataFrame, keep=("example_id",)) -> DataFrame:
        """Raw example rows -> transformed features -> probability of label 1."""
        x = with_features(self.transform.transform(examples, keep), self.transform)
        scored = self.model.transform(x)
        prob = vector_to_array(F.col("probability"))[1]
        extra = [c for c in ("label",) if c in x.columns]
        return scored.select(*keep, *extra, prob.alias("probability"))

    def save(self, spark: SparkSession, path: str) -> None:
        self.transform.save(spark, path + "/transform")
        self.model.write().overwrite().save(path + "/model")
        spark.createDataFrame([(self.kind,)], "kind string").coalesce(1).write.mode("overwrite").json(path + "/kind")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "TrainedModel":
        kind = spark.read.json(path + "/kind").first()["kind"]
        loader = LogisticRegressionModel if kind == "linear" else MultilayerPerceptronClassificationModel
        return cls(FeatureTransform.load(spark, path + "/transform"), loader.load(path + "/model"), kind)


def train_linear(transformed_train: DataFrame, t: FeatureTransform, max_iter: int = 100, reg: float = 1e-3) -> TrainedModel:
    """Logistic regression (a linear model with log loss) on the features."""
    data = with_features(transformed_train, t).select("features", F.col("label").cast("double").alias("label"))
    lr = LogisticRegression(featuresCol="features", labelCol="label", maxIter=max_iter, regParam=reg)
    return TrainedModel(t, lr.fit(data), "linear")


def train_network(
    transformed_train: DataFrame,
    t: FeatureTransform,
    hidden: tuple[int, ...] = (16, 8),
    max_iter: int = 200,
    seed: int = 7,
    warm_start: TrainedModel | None = None,
) -> TrainedModel:
    """Feed-forward classifier with the given hidden layers; optionally starts
    from a previous network's weights."""
    data = with_features(transformed_train, t).select("features", F.col("label").cast("double").alias("label"))
    layers = [feature_count(t), *hidden, 2]
    mlp = MultilayerPerceptronClassifier(featuresCol="features", labelCol="label", layers=layers, maxIter=max_iter, seed=seed)
    if warm_start is not None and warm_start.kind == "network" and list(warm_start.model.getLayers()) == layers:
        mlp.setInitialWeights(warm_start.model.weights)
    return TrainedModel(t, mlp.fit(data), "network")


def predictions(scored: DataFrame) -> DataFrame:
    return scored.withColumn("prediction", (F.col("probability") >= 0.5).cast("int"))


def evaluate_accuracy(predicted: DataFrame, slice_column: str = "container") -> DataFrame:
    """Accuracy overall and per value of ``slice_column`` (NULL its own value)."""
    correct = (F.col("prediction") == F.col("label")).cast("double")
    r = predicted.rollup(slice_column).agg(
        F.count(F.lit(1)).alias("examples"), F.avg(correct).alias("accuracy"), F.grouping_id().alias("_g")
    )
    return r.select(
        F.when(F.col("_g") == 1, F.lit("all")).otherwise(F.lit(slice_column)).alias("slice_column"),
        F.when(F.col("_g") == 1, F.lit(None).cast("string")).otherwise(F.col(slice_column).cast("string")).alias("slice_value"),
        "examples", "accuracy",
    )


def accuracy(predicted: DataFrame) -> float | None:
    row = predicted.agg(F.avg((F.col("prediction") == F.col("label")).cast("double")).alias("a")).first()
    return row["a"]


def passes(candidate: float | None, baseline: float | None, pass_mark: float = PASS_MARK) -> bool:
    """A candidate passes with accuracy >= the pass mark and, when a baseline
    exists, no more than a rounding tolerance below it."""
    if candidate is None or candidate < pass_mark:
        return False
    return baseline is None or candidate >= baseline - TOLERANCE
