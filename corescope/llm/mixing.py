"""Mixes document sources in target proportions.

Every document of a source should be taken the same, fractional number of
times. Pivotal rounding makes that whole: two fractions meet, and chance moves
words from one to the other until one of them is 0 or 1, so that their sum never
changes and each document keeps its expected count. Fractions meet in groups of
about 64 documents of one source and similar size; the one fraction that each
group leaves meets those of other groups, level by level. Documents that make up
much of their source meet all the smaller ones together, before these meet each
other, so that whatever chance decides on them is made up for."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from corescope.sources.tables import materialize

#: A source's words are taken at most this many times.
MAX_COPIES = 3
#: Weights of the sources, repeated in their order.
WEIGHTS = (1, 2, 3)
GROUP = 64
#: Size classes for each doubling of the size on the first level.
CLASSES = 8
#: Documents with more than this share of their source's words are rounded before the others.
LARGE_SHARE = 0.01
_ROUNDED = 1e-9


def word_sizes(docs: DataFrame) -> DataFrame:
    """``doc_id, source, size``: words parted by ASCII white space; a null text has none."""
    words = F.regexp_count(F.col("text").cast("string"), F.lit(r"[^\x20\x09-\x0D]+"))
    return docs.select(F.col("doc_id").cast("long"), F.col("source").cast("string"), F.coalesce(words, F.lit(0)).cast("long").alias("size"))


def _numbered(sizes: DataFrame) -> DataFrame:
    """``sizes`` with ``copy``, a number that tells equal rows apart."""
    counts = sizes.groupBy("doc_id", "source", "size").agg(F.count("*").alias("rows"))
    runs = counts.withColumn("run", F.explode(F.expr("sequence(0L, (rows - 1) div 1000)")))  # keeps the arrays short
    return runs.select("doc_id", "source", "size", F.explode(F.expr("sequence(run * 1000, least(rows, run * 1000 + 1000) - 1)")).alias("copy"))


def source_targets(sizes: DataFrame) -> DataFrame:
    """``source, source_size, target``: all words shared by weight, but no
    source above MAX_COPIES times its size; what it can't take goes to the
    others by weight. Works on one row for each source.

    With sources in order of limit over weight, the first few are at their
    limit and the rest share what is left; the level is the share for each unit
    of weight at the first source that stays below its limit."""
    totals = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    place = F.row_number().over(Window.orderBy(F.asc_nulls_last("source"))) - 1
    weight = F.element_at(F.array(*map(F.lit, WEIGHTS)), (place % len(WEIGHTS) + 1).cast("int")).cast("double")
    limit = (F.col("source_size") * MAX_COPIES).cast("double")
    order = Window.orderBy(F.col("limit") / F.col("weight"), F.asc_nulls_last("source"))
    before, onward = order.rowsBetween(Window.unboundedPreceding, -1), order.rowsBetween(0, Window.unboundedFollowing)
    everything = Window.partitionBy()
    shares = (
        totals.withColumn("weight", weight).withColumn("limit", limit)
        .withColumn("left", F.sum("source_size").over(everything) - F.coalesce(F.sum("limit").over(before), F.lit(0.0)))
        .withColumn("share", F.col("left") / F.sum("weight").over(onward))
        .withColumn("free", F.col("share") * F.col("weight") <= F.col("limit"))
        .withColumn("level", F.min_by("share", F.when(F.col("free"), F.col("limit") / F.col("weight"))).over(everything))
    )
    return shares.select("source", "source_size", F.least("limit", F.coalesce(F.col("level") * F.col("weight"), F.col("limit"))).alias("target"))


def _chance(*parts: Column) -> Column:
    """A number from 0 to 1 that depends on ``parts`` alone."""
    return F.pmod(F.xxhash64(*parts), F.lit(1 << 52)) / F.lit(float(1 << 52))


def _meet(state: Column, unit: Column) -> Column:
    """Move words between the fraction held so far and the next one."""
    held = state["held"]
    words = {side: one["part"] * one["size"] for side, one in (("held", held), ("unit", unit))}
    room = {side: (1 - one["part"]) * one["size"] for side, one in (("held", held), ("unit", unit))}
    to_held, to_unit = F.least(room["held"], words["unit"]), F.least(room["unit"], words["held"])
    gains = _chance(held["doc_id"], unit["doc_id"], held["draw"], unit["draw"]) * (to_held + to_unit) < to_unit
    # the one that gains is filled if it has too little room, else the other is left empty
    fills = F.when(gains, room["held"] <= words["unit"]).otherwise(room["unit"] <= words["held"])
    held_goes = gains == fills
    both = words["held"] + words["unit"]
    goes, stays = F.when(held_goes, held).otherwise(unit), F.when(held_goes, unit).otherwise(held)
    rest = F.when(fills, both - goes["size"]).otherwise(both) / stays["size"]
    return F.struct(
        stays.withField("part", F.least(F.greatest(rest, F.lit(0.0)), F.lit(1.0))).alias("held"),
        F.concat(state["done"], F.array(goes.withField("part", F.when(fills, 1.0).otherwise(0.0)))).alias("done"),
    )


def _share(wanted: Column, words: Column) -> Column:
    """``wanted`` as a part of ``words``, from 0 to 1."""
    return F.coalesce(F.least(F.greatest(F.try_divide(wanted, words), F.lit(0.0)), F.lit(1.0)), F.lit(0.0))


def _settle(state: Column, unit: Column) -> Column:
    """Take or leave one more copy of a large document; the smaller ones provide what is then still wanted."""
    taken = (_chance(unit["doc_id"], unit["draw"], F.lit("large")) < _share(state["wanted"], state["words"])).cast("double")
    return F.struct(
        (state["wanted"] - taken * unit["size"]).alias("wanted"), (state["words"] - unit["size"]).alias("words"),
        F.concat(state["done"], F.array(unit.withField("part", taken))).alias("done"),
    )


#: Columns that are equal for all documents of a source.
_SOURCE = ["source", "source_size", "target"]


def _round_groups(pending: DataFrame, kind: Column, level: int) -> DataFrame:
    """For groups of about GROUP fractions of one source and kind, the
    fractions that have become whole and the one left over."""
    pending = pending.withColumn("kind", kind)
    sizes = pending.groupBy(F.col("source").alias("of"), F.col("kind").alias("like")).agg(F.ceil(F.count("*") / GROUP).alias("groups"))
    place = F.pmod(F.xxhash64("unit.doc_id", "unit.draw", F.lit(level)), "groups")
    units = F.sort_array(F.collect_list("unit"))
    first = F.struct(units[0].alias("held"), F.slice(units, 1, 0).alias("done"))
    return (
        pending.join(sizes, F.col("source").eqNullSafe(F.col("of")) & (F.col("kind") == F.col("like")))
        .groupBy(*_SOURCE, "kind", place.alias("place"))
        .agg(F.aggregate(F.slice(units, F.lit(2), F.size(units)), first, _meet).alias("met"))
        .select(*_SOURCE, "met.held", "met.done")
    )


def mix(docs: DataFrame) -> DataFrame:
    """``doc_id, size, source_size, target, taken`` for every row of ``docs``.

    ``size`` counts the words of the text, ``target`` is the number of words
    wanted from the document's source, null being a source of its own, and
    ``taken`` the document's words in the mix: its size times the whole number
    of copies. Chance depends on ids and sizes alone, so a rerun gives the same
    mix. Documents without words are never taken; rows repeated under one
    doc_id count as documents of their own."""
    sizes = materialize(_numbered(word_sizes(docs)), "mix-sizes")
    targets = source_targets(sizes).withColumnRenamed("source", "of")
    whole = F.floor(F.coalesce(F.try_divide("target", "source_size"), F.lit(0.0)) + _ROUNDED)
    unit = F.struct("size", F.xxhash64("doc_id", "size", "copy").alias("draw"), "doc_id", F.when(F.col("size") > 0, whole).otherwise(0).alias("whole"), F.lit(0.0).alias("part"))
    units = sizes.join(targets, F.col("source").eqNullSafe(F.col("of"))).select(*_SOURCE, unit.alias("unit"))

    # what is wanted beyond the whole copies: of all documents, then of those that are not large
    wanted, words = F.col("target") - whole * F.col("source_size"), F.col("source_size")
    large = F.col("unit.size") > LARGE_SHARE * F.col("source_size")
    by_size = F.sort_array(F.collect_list("unit"), asc=False)
    start = F.struct(wanted.alias("wanted"), words.cast("long").alias("words"), F.slice(by_size, 1, 0).alias("done"))
    settled = materialize(units.where(large).groupBy(*_SOURCE).agg(F.aggregate(by_size, start, _settle).alias("state")), "mix-large")
    left = settled.select(F.col("source").alias("of"), "state.wanted", "state.words")
    part = F.when(F.col("unit.size") > 0, _share(F.coalesce("wanted", wanted), F.coalesce("words", words))).otherwise(0.0)
    units = units.where(~large).join(left, F.col("source").eqNullSafe(F.col("of")), "left").select(*_SOURCE, F.col("unit").withField("part", part).alias("unit"))
    units = materialize(units, "mix-units")
    fractional = F.col("unit.part").between(_ROUNDED, 1 - _ROUNDED)
    decided = [units.where(~fractional).withColumn("unit", F.col("unit").withField("part", F.round("unit.part"))), settled.select(*_SOURCE, F.explode("state.done").alias("unit"))]
    pending, kind, fractions, sources = units.where(fractional), F.floor(F.log2("unit.size") * CLASSES), 1, 0
    while fractions > sources:
        met = materialize(_round_groups(pending, kind, len(decided)), "mix-level")
        decided.append(met.select(*_SOURCE, F.explode("done").alias("unit")))
        pending, kind = met.select(*_SOURCE, F.col("held").alias("unit")), F.lit(0).cast("long")
        fractions, sources = pending.agg(F.count("*"), F.count_distinct(F.struct("source"))).first()
    last = F.when(_chance(F.col("unit.doc_id"), F.lit("last")) < F.col("unit.part"), 1.0).otherwise(0.0)
    decided.append(pending.withColumn("unit", F.col("unit").withField("part", last)))
    taken = F.col("unit.size") * (F.col("unit.whole") + F.col("unit.part").cast("long"))
    return reduce(DataFrame.unionByName, decided).select("unit.doc_id", "unit.size", "source_size", "target", taken.alias("taken"))


def take_mix(docs: DataFrame) -> DataFrame:
    """The rows of ``docs`` as often as the mix takes them. Rows that share a
    doc_id, or have none, are all taken as often as the most taken of them."""
    taken = mix(docs).where("taken > 0").groupBy("doc_id").agg(F.max(F.expr("taken div size")).alias("copies"))
    times = taken.select(F.col("doc_id").alias("id"), F.explode(F.sequence(F.lit(1).cast("long"), "copies")).alias("copy"))
    times = times.hint("merge")  # as large as the corpus
    return docs.alias("docs").join(times.alias("times"), F.col("docs.doc_id").eqNullSafe(F.col("times.id"))).select("docs.*")
