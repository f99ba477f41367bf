"""Loading stored tables, and folders for what jobs write.

All tables are Parquet files or folders named ``<name>.parquet`` under one
base folder.
"""

from __future__ import annotations

import uuid

from pyspark.sql import DataFrame, SparkSession


def table_path(base: str, name: str) -> str:
    return f"{base.rstrip('/')}/{name}.parquet"


def load_table(spark: SparkSession, base: str, name: str) -> DataFrame:
    """Read the stored table ``name`` from the folder ``base``."""
    return spark.read.parquet(table_path(base, name))


def exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists in the storage it names."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(folder)


def stored_bytes(spark: SparkSession, path: str) -> int:
    """Size of the files under ``path``, or of the file that it names."""
    folder = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return folder.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).getContentSummary(folder).getLength()


def scratch_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job, under the cluster's shared
    checkpoint folder (``spark.checkpoint.dir``).

    Streaming checkpoints, sink tables and saved models of a run go here, so
    every executor can reach them; nothing is written to a machine-local
    temporary folder."""
    base = spark.sparkContext.getCheckpointDir()
    if not base:
        base = spark.conf.get("spark.checkpoint.dir", None)
    if not base:
        raise RuntimeError(
            "spark.checkpoint.dir is not set: configure a shared folder for "
            "checkpoints and job outputs"
        )
    return f"{base.rstrip('/')}/corescope/{name}-{uuid.uuid4().hex[:12]}"


def materialize(df: DataFrame, name: str, by: str | None = None) -> DataFrame:
    """Write ``df`` as a Parquet table in a fresh folder under the shared
    checkpoint folder and read it back. With ``by`` each value of that column
    gets a folder of its own, so that readers of one value skip the others.

    Used between stages of long job chains: it cuts the lineage (a lost
    executor recomputes from the table, not from the raw bus) and keeps query
    plans small, without computing the data twice as an RDD checkpoint would."""
    spark = df.sparkSession
    path = scratch_dir(spark, name)
    (df.write.partitionBy(by) if by else df.write).parquet(path)
    return spark.read.parquet(path)
