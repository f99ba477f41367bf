"""Training examples: repeatable split and sample, calendar features, missing
values, and the fitted feature transform shared by training and scoring.

Every fitted constant (means, deviations, bucket boundaries, vocabularies)
comes from the train split only and is small: at most ``top_k`` strings per
vocabulary and ``n - 1`` boundaries. Constants are collected once and then
applied as literal expressions, so scoring runs as plain projections.
"""

from __future__ import annotations

import json
from collections.abc import Sequence
from dataclasses import asdict, dataclass, field

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corescope.functions.hashing import md5_fraction, md5_prefix
from corescope.operators.ordered import select_ranks

KPI_COLUMNS = [
    "example_id", "window_start", "machine", "container", "hour", "cpu_cores", "mem_mb", "rx_mbps",
    "rx_errors", "slice", "attempts", "failures",
]


def split_column(example_id: Column, weights: tuple[int, int] = (2, 1)) -> Column:
    """'train' when the MD5 fraction of the id's decimal text is below
    weights[0] / sum(weights), else 'eval'."""
    cut = weights[0] / float(sum(weights))
    return F.when(md5_fraction(example_id.cast("string")) < F.lit(cut), F.lit("train")).otherwise(F.lit("eval"))


def with_split(examples: DataFrame, weights: tuple[int, int] = (2, 1)) -> DataFrame:
    """Every example row with its split column added."""
    return examples.withColumn("split", split_column(F.col("example_id"), weights))


def split_examples(examples: DataFrame, weights: tuple[int, int] = (2, 1)) -> DataFrame:
    """One row per distinct example_id with its split."""
    return examples.select("example_id").distinct().withColumn("split", split_column(F.col("example_id"), weights))


def sample_fraction(example_id: Column) -> Column:
    """MD5 fraction of 'sample:' + id, salted apart from the split hash."""
    return md5_fraction(F.concat(F.lit("sample:"), example_id.cast("string")))


def hash_sample(examples: DataFrame, rate: float = 0.1) -> DataFrame:
    """Repeatable sample by id: the same ids on every run; a larger rate
    chooses a superset."""
    return examples.where(sample_fraction(F.col("example_id")) < F.lit(rate))


def calendar_columns(epoch_seconds: Column) -> list[Column]:
    """Month, hour and weekday (1 = Sunday) of epoch seconds in UTC,
    independent of the session time zone."""
    days = F.floor(epoch_seconds / 86400).cast("int")
    return [
        F.month(F.date_from_unix_date(days)).alias("month"),
        F.floor(F.pmod(epoch_seconds, F.lit(86400)) / 3600).cast("int").alias("hour"),
        (F.pmod(days + 4, F.lit(7)) + 1).cast("int").alias("weekday"),
        epoch_seconds.cast("bigint").alias("epoch_seconds"),
    ]


def calendar_features(examples: DataFrame) -> DataFrame:
    return examples.select("example_id", *calendar_columns(F.col("window_start")))


def fill_missing(df: DataFrame, cols: Sequence[str] | None = None) -> DataFrame:
    """Missing text becomes '' and missing numbers 0; NaN is not missing and
    stays NaN (so ``coalesce`` rather than ``fillna``)."""
    cols = list(cols or df.columns)
    types = dict(df.dtypes)
    out = []
    for c in df.columns:
        if c in cols and types[c] == "string":
            out.append(F.coalesce(F.col(c), F.lit("")).alias(c))
        elif c in cols and types[c] in ("double", "float"):
            out.append(F.coalesce(F.col(c), F.lit(0.0)).cast(types[c]).alias(c))
        elif c in cols and types[c] in ("bigint", "int", "smallint", "tinyint"):
            out.append(F.coalesce(F.col(c), F.lit(0)).cast(types[c]).alias(c))
        else:
            out.append(F.col(c))
    return df.select(*out)


def ratio_label(value: Column, base: Column, ratio: float = 0.2) -> Column:
    """1 when neither side is NaN and value > ratio * base, else 0 (inputs
    already filled). Both sides are tested for NaN because Spark orders NaN
    above every number."""
    return F.when(~F.isnan(value) & ~F.isnan(base) & (value > F.lit(ratio) * base), F.lit(1)).otherwise(F.lit(0))


def query_examples(examples: DataFrame, rate: float = 0.1, ratio: float = 0.2) -> DataFrame:
    """Sampled training rows with calendar features and the degraded label."""
    s = fill_missing(hash_sample(examples, rate), ["attempts", "failures"])
    return s.select(
        "example_id", "container", "slice", "cpu_cores", "mem_mb", "rx_mbps", "rx_errors",
        *calendar_columns(F.col("window_start")),
        ratio_label(F.col("failures"), F.col("attempts"), ratio).alias("label"),
    )


def one_hot(index: Column, size: int) -> Column:
    """Indicator vector (array of doubles) of fixed ``size``; an index outside
    [0, size) goes to slot 0."""
    slot = F.when((index >= 0) & (index < size), index).otherwise(F.lit(0))
    return F.transform(F.sequence(F.lit(0), F.lit(size - 1)), lambda i: F.when(i == slot, F.lit(1.0)).otherwise(F.lit(0.0)))


# ---------------------------------------------------------------------------
# Fitted transform
# ---------------------------------------------------------------------------


@dataclass
class FeatureSpec:
    dense: tuple[str, ...] = ("cpu_cores", "mem_mb", "rx_errors")
    bucketed: str = "rx_mbps"
    buckets: int = 10
    vocab: tuple[str, ...] = ("container", "slice")
    top_k: int = 1000
    oov: int = 10
    category: str = "hour"
    category_size: int = 24
    ratio: float = 0.2


@dataclass
class FeatureTransform:
    """Constants fitted on the train split, applied identically everywhere."""

    spec: FeatureSpec
    means: dict = field(default_factory=dict)
    stds: dict = field(default_factory=dict)
    boundaries: list = field(default_factory=list)
    vocabularies: dict = field(default_factory=dict)

    # ---- fitting
    @classmethod
    def fit(cls, train: DataFrame, spec: FeatureSpec | None = None) -> "FeatureTransform":
        spec = spec or FeatureSpec()
        filled = fill_missing(train)
        means, stds = fit_z_score(filled, spec.dense)
        bounds = fit_quantile_boundaries(filled, spec.bucketed, spec.buckets)
        vocabs = {c: fit_vocabulary(filled, c, spec.top_k) for c in spec.vocab}
        return cls(spec, means, stds, bounds, vocabs)

    # ---- applying
    def dense_column(self, c: str) -> Column:
        x = F.col(c).cast("double")
        centred = x - F.lit(self.means[c])
        sd = self.stds[c]
        return (centred / F.lit(sd) if sd and sd > 0 else centred).alias(c + "_xf")

    def bucket_column(self) -> Column:
        x = F.col(self.spec.bucketed).cast("double")
        n = F.lit(0)
        for b in self.boundaries:
            n = n + (x >= F.lit(b)).cast("int")
        return F.when(F.isnan(x), F.lit(None).cast("int")).otherwise(n).cast("int").alias(self.spec.bucketed + "_xf")

    def vocab_column(self, c: str) -> Column:
        vocab = self.vocabularies[c]
        size = len(vocab)
        hashed = F.lit(size) + F.pmod(md5_prefix(F.col(c)), F.lit(self.spec.oov))
        if vocab:
            lookup = F.create_map(*[x for i, v in enumerate(vocab) for x in (F.lit(v), F.lit(i))])
            idx = F.coalesce(F.element_at(lookup, F.col(c)), hashed)
        else:
            idx = hashed
        return idx.cast("int").alias(c + "_xf")

    def vocab_size(self, c: str) -> int:
        return len(self.vocabularies[c]) + self.spec.oov

    def transform(self, examples: DataFrame, keep: Sequence[str] = ("example_id",)) -> DataFrame:
        """Transformed columns of raw example rows (filled first)."""
        f = fill_missing(examples)
        s = self.spec
        cols = [F.col(k) for k in keep]
        cols += [self.dense_column(c) for c in s.dense]
        cols.append(self.bucket_column())
        cols += [self.vocab_column(c) for c in s.vocab]
        cols.append(one_hot(F.col(s.category), s.category_size).alias(s.category + "_xf"))
        if "failures" in examples.columns and "attempts" in examples.columns:
            cols.append(ratio_label(F.col("failures").cast("double"), F.col("attempts").cast("double"), s.ratio).alias("label"))
        return f.select(*cols)

    # ---- persistence (a one-row JSON table, so any shared file system works)
    def to_json(self) -> str:
        d = asdict(self)
        return json.dumps(d)

    @classmethod
    def from_json(cls, text: str) -> "FeatureTransform":
        d = json.loads(text)
        spec = FeatureSpec(**{k: tuple(v) if isinstance(v, list) else v for k, v in d["spec"].items()})
        return cls(spec, d["means"], d["stds"], d["boundaries"], d["vocabularies"])

    def save(self, spark: SparkSession, path: str) -> None:
        spark.createDataFrame([(self.to_json(),)], "spec string").coalesce(1).write.mode("overwrite").json(path)

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "FeatureTransform":
        return cls.from_json(spark.read.json(path).first()["spec"])


def fit_z_score(filled_train: DataFrame, cols: Sequence[str]) -> tuple[dict, dict]:
    """Mean and population deviation of each column over train rows, NaN ignored."""
    aggs = []
    for c in cols:
        x = F.when(~F.isnan(F.col(c).cast("double")), F.col(c).cast("double"))
        aggs += [F.avg(x).alias("m_" + c), F.stddev_pop(x).alias("s_" + c)]
    row = filled_train.agg(*aggs).first()
    means = {c: (row["m_" + c] if row["m_" + c] is not None else 0.0) for c in cols}
    stds = {c: (row["s_" + c] if row["s_" + c] is not None else 0.0) for c in cols}
    return means, stds


def fit_quantile_boundaries(filled_train: DataFrame, col: str, n: int = 10) -> list:
    """Distinct equal-frequency boundaries: b_i is the smallest train value with
    at least i/n of the (non-NaN) values at or below it."""
    x = F.col(col).cast("double")
    values = filled_train.where(~F.isnan(x)).select(x.alias("_x"))
    row = select_ranks(values, [], "_x", [(i, n) for i in range(1, n)]).first()
    return sorted({row[f"q{i}"] for i in range(n - 1) if row[f"q{i}"] is not None})


def fit_vocabulary(filled_train: DataFrame, col: str, top_k: int = 1000) -> list:
    """The ``top_k`` most frequent train values (ties by code point)."""
    counts = filled_train.groupBy(col).agg(F.count(F.lit(1)).alias("_n"))
    top = counts.orderBy(F.col("_n").desc(), F.col(col).asc()).limit(top_k).collect()
    return [r[col] for r in top]


def z_score(examples_split: DataFrame, transform: FeatureTransform) -> DataFrame:
    f = fill_missing(examples_split)
    return f.select("example_id", "split", *[transform.dense_column(c) for c in transform.spec.dense])


def quantile_buckets(examples_split: DataFrame, transform: FeatureTransform) -> DataFrame:
    return fill_missing(examples_split).select("example_id", "split", transform.bucket_column())


def vocabulary_index(examples_split: DataFrame, transform: FeatureTransform) -> DataFrame:
    f = fill_missing(examples_split)
    return f.select("example_id", "split", *[transform.vocab_column(c) for c in transform.spec.vocab])
