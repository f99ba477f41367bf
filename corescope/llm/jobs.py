"""Named jobs ``(spark, base) -> DataFrame`` that apply the operators of this
package to the tables ``<base>/<table>.parquet``, whole."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from corescope.llm import embedding_graph, language_id, license_scan, mixing, packing, page_text, pieces, quality_gam, simhash, warc
from corescope.llm import quality_rules as rules
from corescope.sources.tables import load_table, scratch_dir


def simhash_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document."""
    return simhash.near_duplicates(load_table(spark, base, "documents"))


def quality_rules(spark: SparkSession, base: str) -> DataFrame:
    """Counts, rule verdict and calibrated quality of every document."""
    docs = load_table(spark, base, "documents")
    return rules.apply_rules(docs, rules.fit(docs, load_table(spark, base, "labels")))


def _held_out(divisor: int, remainder: int) -> Column:
    """Marks the documents that models never learn from, by the CRC-32 of the id as text."""
    return F.crc32(F.col("doc_id").cast("string").cast("binary")) % divisor == remainder


def languages(spark: SparkSession, base: str) -> DataFrame:
    """Predicted language of every document. A quarter of them, marked
    ``held_out``, is never learned from."""
    docs = load_table(spark, base, "documents")
    held_out = _held_out(4, 2)
    found = language_id.predict(docs, language_id.fit(docs.where(~held_out)))
    return found.select("doc_id", held_out.alias("held_out"), "lang_pred", "score")


def quality_scores(spark: SparkSession, base: str) -> DataFrame:
    """Quality score of every document. A third of them, marked ``held_out``,
    is never learned from."""
    docs = load_table(spark, base, "documents")
    held_out = _held_out(3, 1)
    tables = quality_gam.fit(docs, load_table(spark, base, "labels").where(~held_out))
    return quality_gam.classify(docs, tables).select("doc_id", held_out.alias("held_out"), "score", "predicted")


def page_texts(spark: SparkSession, base: str) -> DataFrame:
    """Main text of every web page."""
    return page_text.extract_text(load_table(spark, base, "pages"))


def page_archives(spark: SparkSession, base: str) -> DataFrame:
    """Write every web page to WARC archives in a fresh folder and read them back."""
    path = scratch_dir(spark, "archives")
    warc.register(spark)
    warc.page_records(load_table(spark, base, "pages")).write.format("warc").mode("append").save(path)
    return warc.archived_pages(spark, path)


def source_mix(spark: SparkSession, base: str) -> DataFrame:
    """How often every document is taken into a mix with target shares of the sources."""
    return mixing.mix(load_table(spark, base, "documents"))


def piece_ids(spark: SparkSession, base: str) -> DataFrame:
    """Every document as SentencePiece ids, and the text restored from them."""
    encoded = pieces.encode(load_table(spark, base, "documents"), pieces.Vocabulary.load(), restore=True)
    return encoded.withColumn("n_pieces", F.size("pieces"))


def document_licences(spark: SparkSession, base: str) -> DataFrame:
    """Licences that every document states."""
    return license_scan.scan(load_table(spark, base, "documents"))


def embedding_near_duplicates(spark: SparkSession, base: str) -> DataFrame:
    """Links and near-duplicate class of every embedding."""
    return embedding_graph.near_duplicates(load_table(spark, base, "embeddings"))


def packed_sequences(spark: SparkSession, base: str) -> DataFrame:
    """Where every token of every document lies in packed training sequences."""
    packed = packing.pack(load_table(spark, base, "documents"))
    return packed.withColumn("ids_crc32", F.crc32("ids")).drop("ids")
