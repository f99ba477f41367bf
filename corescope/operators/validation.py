"""Data validation of training examples: profiles, skew, expectations, anomalies."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corescope.operators.ordered import select_ranks

NUMERIC_TYPES = ("bigint", "int", "smallint", "tinyint", "double", "float")


def _long_values(df: DataFrame, cols, by: str) -> DataFrame:
    """(by, column_name, num, text, is_nan) for every cell of ``cols``."""
    types = dict(df.dtypes)
    cells = []
    for c in cols:
        numeric = types[c] in NUMERIC_TYPES
        num = F.col(c).cast("double") if numeric else F.lit(None).cast("double")
        is_nan = F.isnan(F.col(c)) if types[c] in ("double", "float") else F.lit(False)
        cells.append(F.struct(F.lit(c).alias("column_name"), num.alias("num"), F.col(c).cast("string").alias("text"), is_nan.alias("is_nan")))
    return df.select(F.col(by), F.explode(F.array(*cells)).alias("_c")).select(by, "_c.*")


def profile(df: DataFrame, cols=None, by: str = "split") -> DataFrame:
    """Per (split, column): rows, missing, NaN and zero counts, mean, population
    deviation, min, lower median and max of numeric values (NULL for text),
    distinct non-NULL values and the most frequent one (ties to the smallest).

    One pass builds a long table; the moments are ordinary aggregates, the
    median an exact distributed rank selection, the top value an aggregate
    over per-value counts, so no column is gathered in one task."""
    cols = list(cols or [c for c in df.columns if c != by])
    long = _long_values(df, cols, by)
    clean = F.when(F.col("num").isNotNull() & ~F.col("is_nan"), F.col("num"))
    keys = [by, "column_name"]
    stats = long.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count_if(F.col("text").isNull()).alias("missing"),
        F.count_if(F.col("is_nan")).alias("nan_count"),
        F.count_if(F.col("num") == 0).alias("zeros"),
        F.avg(clean).alias("mean"),
        F.stddev_pop(clean).alias("stddev"),
        F.min(clean).alias("min"),
        F.max(clean).alias("max"),
        F.count_distinct(F.col("text")).alias("distinct_values"),
    )
    med = select_ranks(long.select(*keys, clean.alias("_x")), keys, "_x", [(1, 2)]).select(*keys, F.col("q0").alias("median"))
    per_value = long.where(F.col("text").isNotNull()).groupBy(*keys, "text").agg(
        F.count(F.lit(1)).alias("_n"), F.first("num").alias("_num")
    )
    top = per_value.groupBy(*keys).agg(
        F.min(F.struct((-F.col("_n")).alias("neg"), F.col("_num"), F.col("text"))).alias("_t")
    ).select(*keys, F.col("_t.text").alias("top_value"), (-F.col("_t.neg")).alias("top_count"))
    out = stats.join(med, keys, "left").join(top, keys, "left")
    return out.select(
        F.col(by).alias("split"), "column_name", "rows", "missing", "nan_count", "zeros", "mean", "stddev",
        "min", "median", "max", "distinct_values", "top_value", F.col("top_count").cast("bigint").alias("top_count"),
    )


def compare_profiles(profiles: DataFrame, left: str = "train", right: str = "eval") -> DataFrame:
    """Train and eval statistics side by side per column, and the mean shift in
    train deviations."""
    def side(name, p):
        return profiles.where(F.col("split") == name).select(
            "column_name",
            F.col("rows").alias(p + "_rows"),
            F.when(F.col("rows") > 0, F.col("missing") / F.col("rows")).alias(p + "_missing_ratio"),
            F.col("mean").alias(p + "_mean"),
            F.col("stddev").alias(p + "_stddev"),
            F.col("distinct_values").alias(p + "_distinct"),
        )

    j = side(left, "train").join(side(right, "eval"), "column_name", "full")
    shift = F.when(
        F.col("eval_mean").isNotNull() & F.col("train_mean").isNotNull() & (F.col("train_stddev") != 0),
        (F.col("eval_mean") - F.col("train_mean")) / F.col("train_stddev"),
    )
    return j.select(
        "column_name", "train_rows", "eval_rows", "train_missing_ratio", "eval_missing_ratio", "train_mean",
        "eval_mean", "train_stddev", "eval_stddev", "train_distinct", "eval_distinct", shift.alias("mean_shift"),
    )


def infer_expectations(train: DataFrame, cols=None, max_allowed: int = 20) -> DataFrame:
    """Each column's SQL type, whether it had no NULL in train, and for text
    columns with at most ``max_allowed`` distinct values the sorted list."""
    spark = train.sparkSession
    cols = list(cols or train.columns)
    types = dict(train.dtypes)
    counts = train.agg(
        *[F.count_if(F.col(c).isNull()).alias("n_" + c) for c in cols],
        *[F.count_distinct(F.col(c)).alias("d_" + c) for c in cols if types[c] == "string"],
    ).first()
    small = [c for c in cols if types[c] == "string" and counts["d_" + c] <= max_allowed]
    allowed = {}
    if small:
        row = train.agg(*[F.array_sort(F.collect_set(F.col(c))).alias(c) for c in small]).first()
        allowed = {c: list(row[c]) for c in small}
    rows = [(c, types[c], counts["n_" + c] == 0, allowed.get(c)) for c in cols]
    return spark.createDataFrame(rows, "column_name string, data_type string, required boolean, allowed array<string>")


def validate_examples(examples: DataFrame, expectations: DataFrame) -> DataFrame:
    """Anomalies of ``examples`` against expectations, per (column, kind) with
    the number of rows affected; no rows means the data passes."""
    spark = examples.sparkSession
    exp = {r["column_name"]: r for r in expectations.collect()}
    types = dict(examples.dtypes)
    checks = [F.count(F.lit(1)).alias("_all")]
    for c, r in exp.items():
        if c not in types:
            continue
        if r["required"]:
            checks.append(F.count_if(F.col(c).isNull()).alias("null_" + c))
        if r["allowed"] is not None:
            checks.append(F.count_if(F.col(c).isNotNull() & ~F.col(c).isin(list(r["allowed"]))).alias("unk_" + c))
    row = examples.agg(*checks).first()
    out = []
    for c, r in exp.items():
        if c not in types:
            out.append((c, "missing_column", row["_all"]))
            continue
        if types[c] != r["data_type"]:
            out.append((c, "wrong_type", row["_all"]))
        if r["required"]:
            out.append((c, "null_in_required", row["null_" + c]))
        if r["allowed"] is not None:
            out.append((c, "unknown_value", row["unk_" + c]))
    for c in types:
        if c not in exp:
            out.append((c, "new_column", row["_all"]))
    out = [o for o in out if o[2] and o[2] > 0]
    return spark.createDataFrame(out, "column_name string, anomaly string, n_rows bigint")
