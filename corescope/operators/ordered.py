"""Order-dependent steps that stay parallel when one series is huge.

A plain ``Window.partitionBy(series)`` sorts a whole series in one task; a
container carrying a third of all rows would then sit on one executor. These
helpers partition by (series, time bucket) instead, so no task sorts more
than one bucket of one series, and bridge bucket edges with a small table
holding one row per (series, bucket).
"""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corescope.functions.timecols import floor_micros
from corescope.sources.tables import materialize

DEFAULT_BUCKET_SECONDS = 3600
#: Where a row is sorted: its time bucket and its series.
PLACE = ["_bucket", "_series"]
#: The bucket of rows without a time.
NO_TIME = -(2**63)


def equal_keys(left: str, right: str, keys: Sequence[str]) -> Column:
    """Join condition on ``keys`` of two aliased tables; NULL equals NULL."""
    return reduce(lambda a, b: a & b, [F.col(f"{left}.{k}").eqNullSafe(F.col(f"{right}.{k}")) for k in keys])


def _bucketed(df: DataFrame, keys: Sequence[str], ts: str, bucket_seconds: float) -> DataFrame:
    """``df`` with its ``_bucket`` and ``_series`` (a struct of the keys), shuffled by both.

    The number of partitions is stated, so Spark does not merge them: it would go by their
    compressed size, and sorting these narrow rows takes over thirty times that in memory.

    A struct equals another one with NULL in the same places, and rows without a time share the
    first bucket. So a plain equality joins them, and rows stay where they are; a null-safe one
    would shuffle them all again."""
    parts = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    bucket = F.coalesce(floor_micros(F.col(ts), bucket_seconds), F.lit(NO_TIME))
    placed = df.withColumns({"_bucket": bucket, "_series": F.struct(*keys)})
    return placed.repartition(parts, *PLACE)


def _beside(rows: DataFrame, totals: DataFrame, how: str = "inner") -> DataFrame:
    """Bucketed rows (``_s``) next to the one row (``_c``) of ``totals`` for their series and bucket."""
    s, c = rows.alias("_s"), totals.alias("_c")
    return s.join(c, reduce(lambda a, b: a & b, [F.col("_s." + k) == F.col("_c." + k) for k in PLACE]), how)


def _columns(df: DataFrame, keys: Sequence[str]) -> list[Column]:
    """The columns that ``df`` had before it was bucketed. Keys come from ``_series``, so they are shuffled once."""
    return [F.col("_s._series")[c].alias(c) if c in keys else F.col("_s." + c) for c in df.columns]


def previous_in_order(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    cols: Sequence[str],
    bucket_seconds: float = DEFAULT_BUCKET_SECONDS,
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prev_<c>`` for each of ``cols``: the value on the previous row of the
    same series (``keys``) in ``order``; NULL on a series' first row.

    ``order[0]`` must be a timestamp; it also defines the buckets. Also adds
    ``has_prev`` telling a first row apart from a previous NULL value."""
    ts = order[0]
    b = _bucketed(df, keys, ts, bucket_seconds)
    w = Window.partitionBy(*PLACE).orderBy(*order)
    staged = b.select(
        "*",
        F.row_number().over(w).alias("_rn"),
        *[F.lag(c).over(w).alias("_lag_" + c) for c in cols],
    )
    # max of a struct led by the order columns picks the bucket's last row
    last_row = F.struct(*[F.col(c).alias("_o" + str(i)) for i, c in enumerate(order)], *[F.col(c).alias(c) for c in cols])
    # grouping the windowed rows reuses their (series, bucket) partitioning: no second shuffle
    per_bucket = staged.groupBy(*PLACE).agg(F.max(last_row).alias("_last"))
    wb = Window.partitionBy("_series").orderBy("_bucket")
    joined = _beside(staged, per_bucket.select(*PLACE, F.lag("_last").over(wb).alias("_carry")), "left")
    first = F.col("_s._rn") == 1
    out = _columns(df, keys)
    out += [F.when(first, F.col("_c._carry")[c]).otherwise(F.col("_s._lag_" + c)).alias(prefix + c) for c in cols]
    out.append(F.when(first, F.col("_c._carry").isNotNull()).otherwise(F.lit(True)).alias("has_prev"))
    return joined.select(*out)


def last_non_null(
    df: DataFrame,
    keys: Sequence[str],
    order: Sequence[str],
    col: str,
    out: str,
    bucket_seconds: float = DEFAULT_BUCKET_SECONDS,
) -> DataFrame:
    """Add ``out``: the last non-NULL value of ``col`` up to and including the
    current row of the series, in ``order``."""
    ts = order[0]
    b = _bucketed(df, keys, ts, bucket_seconds)
    w = Window.partitionBy(*PLACE).orderBy(*order).rowsBetween(Window.unboundedPreceding, 0)
    staged = b.withColumn("_within", F.last(col, ignorenulls=True).over(w))
    tagged = F.when(
        F.col(col).isNotNull(),
        F.struct(*[F.col(c).alias("_o" + str(i)) for i, c in enumerate(order)], F.col(col).alias("_v")),
    )
    per_bucket = staged.groupBy(*PLACE).agg(F.max(tagged)["_v"].alias("_blast"))
    wb = Window.partitionBy("_series").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    carry = per_bucket.select(*PLACE, F.last("_blast", ignorenulls=True).over(wb).alias("_carry"))
    return _beside(staged, carry, "left").select(
        *_columns(df, keys),
        F.coalesce(F.col("_s._within"), F.col("_c._carry")).alias(out),
    )


def numbered_in_order(
    df: DataFrame, keys: Sequence[str], order: Sequence[str], out: str, bucket_seconds: float = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """Add ``out``: the position of each row in its series, from 1. ``order[0]``
    must be a timestamp."""
    w = Window.partitionBy(*PLACE).orderBy(*order)
    staged = _bucketed(df, keys, order[0], bucket_seconds).withColumn("_rn", F.row_number().over(w))
    sizes = staged.groupBy(*PLACE).agg(F.count(F.lit(1)).alias("_size"))
    earlier = Window.partitionBy("_series").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(*PLACE, F.coalesce(F.sum("_size").over(earlier), F.lit(0)).alias("_before"))
    return _beside(staged, before).select(*_columns(df, keys), (F.col("_s._rn") + F.col("_c._before")).alias(out))


def _cumulated(values: DataFrame, keys: Sequence[str], value: str, partitions: int | None) -> DataFrame:
    """``keys, _v, _g, _n`` for every distinct non-NULL value of a group: the
    value, how many of the group's values are at most as large, and how many
    there are. No group is gathered in one task: equal values are counted first,
    the counts range-partitioned and stored with the number of their slice, each
    slice summed up on its own and the slices joined by a small table of totals."""
    keys = list(keys)
    parts = partitions or int(values.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    counts = values.where(F.col(value).isNotNull()).groupBy(*keys, value).agg(F.count(F.lit(1)).alias("_c"))
    ranged = counts.repartitionByRange(parts, *[F.col(k) for k in keys], F.col(value))
    # stored once: a slice computed anew could have other borders
    ranged = materialize(ranged.withColumn("_pid", F.spark_partition_id()), "rank-slices")
    w = Window.partitionBy("_pid", *keys).orderBy(value).rowsBetween(Window.unboundedPreceding, 0)
    slices = ranged.groupBy("_pid", *keys).agg(F.sum("_c").alias("_slice"))
    ws = Window.partitionBy(*keys).orderBy("_pid")
    offsets = slices.select(
        "_pid", *keys,
        F.coalesce(F.sum("_slice").over(ws.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0)).alias("_off"),
        F.sum("_slice").over(ws.rowsBetween(Window.unboundedPreceding, Window.unboundedFollowing)).alias("_n"),
    )
    l, o = ranged.withColumn("_cum", F.sum("_c").over(w)).alias("l"), offsets.alias("o")
    return l.join(o, equal_keys("l", "o", ["_pid", *keys])).select(
        *[F.col("l." + k).alias(k) for k in keys], F.col("l." + value).alias("_v"),
        (F.col("l._cum") + F.col("o._off")).alias("_g"), F.col("o._n").alias("_n"),
    )


def select_ranks(
    values: DataFrame,
    keys: Sequence[str],
    value: str,
    fractions: Sequence[tuple[int, int]],
    partitions: int | None = None,
) -> DataFrame:
    """Exact order statistics: for each group of ``keys`` and each fraction
    ``num/den`` the smallest value ``v`` such that at least ``num/den`` of the
    group's non-NULL values are <= v. Returns ``keys`` plus ``q0, q1, ...``."""
    aggs = []
    for i, (num, den) in enumerate(fractions):
        target = F.greatest(F.floor((F.col("_n") * num + (den - 1)) / den), F.lit(1))
        aggs.append(F.min(F.when(F.col("_g") >= target, F.col("_v"))).alias(f"q{i}"))
    return _cumulated(values, keys, value, partitions).groupBy(*keys).agg(*aggs)


def percentiles(
    values: DataFrame, keys: Sequence[str], value: str, fractions: Sequence[float], partitions: int | None = None
) -> DataFrame:
    """Exact percentiles, linearly interpolated between closest ranks, for each
    group of ``keys``. Returns ``keys`` plus ``q0, q1, ...``."""
    aggs = []
    for i, fraction in enumerate(fractions):
        place = (F.col("_n") - 1) * F.lit(float(fraction))
        aggs += [
            F.min(F.when(F.col("_g") > F.floor(place), F.col("_v"))).alias(f"_low{i}"),
            F.min(F.when(F.col("_g") > F.ceil(place), F.col("_v"))).alias(f"_high{i}"),
            F.max(place - F.floor(place)).alias(f"_part{i}"),
        ]
    found = _cumulated(values, keys, value, partitions).groupBy(*keys).agg(*aggs)
    return found.select(*keys, *[
        ((1 - F.col(f"_part{i}")) * F.col(f"_low{i}") + F.col(f"_part{i}") * F.col(f"_high{i}")).alias(f"q{i}")
        for i in range(len(fractions))
    ])


def counted_up_to(
    points: DataFrame, moments: DataFrame, keys: Sequence[str], ts: str, weights: Sequence[str], bucket_seconds: float = DEFAULT_BUCKET_SECONDS
) -> DataFrame:
    """``moments`` with ``up_to_<w>`` for each of ``weights``: the sum of that column over the
    ``points`` of the same ``keys`` whose ``ts`` is not later.

    Points and moments are sorted together in each time bucket, and a bucket starts from the total
    of those before it. So the work does not depend on how many points lie before a moment."""
    order = Window.partitionBy(*PLACE).orderBy(ts, F.col("_moment").asc())
    rows = points.select(*keys, ts, *weights).withColumn("_moment", F.lit(False)).unionByName(
        moments.withColumn("_moment", F.lit(True)), allowMissingColumns=True
    )
    rows = _bucketed(rows, keys, ts, bucket_seconds)
    sizes = rows.groupBy(*PLACE).agg(*[F.coalesce(F.sum(w), F.lit(0)).alias("_all_" + w) for w in weights])
    earlier = Window.partitionBy("_series").orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    before = sizes.select(*PLACE, *[F.coalesce(F.sum("_all_" + w).over(earlier), F.lit(0)).alias("_before_" + w) for w in weights])
    within = rows.select("*", *[F.coalesce(F.sum(w).over(order), F.lit(0)).alias("_within_" + w) for w in weights]).where("_moment")
    return _beside(within, before).select(
        *_columns(moments, keys), *[(F.col("_s._within_" + w) + F.col("_c._before_" + w)).alias("up_to_" + w) for w in weights]
    )
