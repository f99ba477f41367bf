"""Connected components of a link table too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from corescope.sources.tables import materialize


def _larger_to_least(links: DataFrame) -> DataFrame:
    """Every node hands its larger neighbours to the least node it knows."""
    both = links.select(F.col("hi").alias("node"), F.col("lo").alias("other")).unionByName(
        links.select(F.col("lo").alias("node"), F.col("hi").alias("other"))
    )
    least = both.groupBy("node").agg(F.min("other").alias("least"))
    return (
        both.where("other > node")
        .join(least, "node")
        .select(F.col("other").alias("hi"), F.least("node", "least").alias("lo"))
        .distinct()
    )


def _smaller_to_least(links: DataFrame) -> DataFrame:
    """Every node hands itself and its smaller neighbours to the least of them."""
    least = links.groupBy("hi").agg(F.min("lo").alias("least"))
    return (
        links.join(least, "hi")
        .select(F.explode(F.array("hi", "lo")).alias("hi"), F.col("least").alias("lo"))
        .where("hi > lo")
        .distinct()
    )


def connected_components(links: DataFrame) -> DataFrame:
    """``node, component`` for every node of ``links(a, b)`` that is not the
    least of its component; ``component`` is that least node.

    Alternates two local steps until nothing moves, which takes a number of
    rounds that grows with the logarithm of the component size. Each round is
    written to the shared checkpoint folder; only a count and a checksum reach
    the driver. Links of a node to itself or to null are ignored, repeated and
    reversed links count once, and an empty table gives an empty result."""
    links = materialize(
        links.where("a != b").select(F.greatest("a", "b").alias("hi"), F.least("a", "b").alias("lo")).distinct(),
        "components",
    )
    before = None
    while True:
        state = links.agg(F.count("*"), F.sum(F.xxhash64("hi", "lo").cast("decimal(38,0)"))).first()
        if state == before or state[0] == 0:
            return links.select(F.col("hi").alias("node"), F.col("lo").alias("component"))
        before = state
        links = materialize(_smaller_to_least(_larger_to_least(links)), "components")
