"""The live message broker (Kafka) behind the schema of the stored bus."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from corescope.sources.feed import ENVELOPE_SCHEMA, ROUTES

TOPICS = tuple(topic for _, topic in ROUTES)


def subscription_options(servers: str, topics: Sequence[str] = TOPICS, starting: str = "earliest") -> dict[str, str]:
    """Options of Spark's Kafka source. ``starting`` is "earliest", "latest" or
    a JSON text of offsets; a job with a checkpoint resumes from that instead.
    Records the broker has already deleted stop the job rather than go unseen."""
    return {
        "kafka.bootstrap.servers": servers, "subscribe": ",".join(topics), "startingOffsets": starting, "failOnDataLoss": "true",
    }


def as_bus_records(records: DataFrame) -> DataFrame:
    """Broker records (key and value in bytes) with the columns of the stored bus."""
    return records.select(*[F.col(f.name).cast(f.dataType).alias(f.name) for f in ENVELOPE_SCHEMA.fields])


def subscribe(
    spark: SparkSession, servers: str, topics: Sequence[str] = TOPICS, starting: str = "earliest", source: str = "kafka"
) -> DataFrame:
    """Stream of the subscribed topics' records. The source "kafka" needs Spark's
    Kafka package; "topic-log" reads an archive of topics, see ``topic_log``."""
    options = subscription_options(servers, topics, starting)
    return as_bus_records(spark.readStream.format(source).options(**options).load())


def publish(records: DataFrame, servers: str | None = None, path: str | None = None) -> None:
    """Write ``records(topic, timestamp, key, value)`` to the broker at
    ``servers``, or append them to Parquet files under ``path``."""
    rows = records.select("topic", "timestamp", "key", "value")
    if (servers is None) == (path is None):
        raise ValueError("name either the broker's servers or a path")
    if servers:
        rows.drop("timestamp").write.format("kafka").option("kafka.bootstrap.servers", servers).save()
    else:
        rows.write.mode("append").parquet(path)
