"""From raw documents to token ids for training, in five stages.

``run`` applies the stages to the table ``documents`` of a folder. Each stage
reads what the one before has written, so that a failed run loses one stage at
most, and all but the last keep the columns of ``documents``."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corescope.llm import language_id, mixing, pieces, quality_rules, simhash
from corescope.sources.tables import load_table, materialize


def known_languages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents in one of the languages that the labelled ones are written in."""
    return language_id.keep_known(docs, language_id.fit(docs))


def good_quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that pass the fixed rules and the model trained on labels."""
    return quality_rules.keep_good(docs, quality_rules.fit(docs, load_table(spark, sf_dir, "labels")))


def without_near_copies(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of each group with close fingerprints."""
    return simhash.keep_one_of_each(docs)


def mixed_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents repeated or left out so that sources have their target shares."""
    return mixing.take_mix(docs)


def token_ids(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents as SentencePiece ids."""
    return pieces.encode(docs, pieces.Vocabulary.load()).withColumn("n_pieces", F.size("pieces"))


STAGES = [
    ("language ID", known_languages),
    ("quality rules", good_quality),
    ("SimHash near-dedup", without_near_copies),
    ("mixing sources", mixed_sources),
    ("SentencePiece encoding", token_ids),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Token ids of the documents that all stages keep."""
    docs = load_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, sf_dir), f"corpus-{name.lower().replace(' ', '-')}")
    return docs
