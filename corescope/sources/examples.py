"""Training examples delivered as comma-separated files."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

EXAMPLE_SCHEMA = (
    "example_id bigint, window_start bigint, machine string, container string, hour int, cpu_cores double, mem_mb double, "
    "rx_mbps double, rx_errors bigint, slice string, attempts double, failures double"
)
#: Quotes are doubled inside a quoted cell, which may hold line breaks; white space belongs to the text.
CSV_OPTIONS = {
    "header": "true", "multiLine": "true", "quote": '"', "escape": '"', "nullValue": "", "emptyValue": "", "nanValue": "NaN",
    "ignoreLeadingWhiteSpace": "false", "ignoreTrailingWhiteSpace": "false", "encoding": "UTF-8",
}


def read_example_files(spark: SparkSession, folder: str, schema: str = EXAMPLE_SCHEMA) -> DataFrame:
    """Every row of the files in ``folder`` under the declared schema. An empty
    cell is a missing value; a cell of another kind than declared, or a header
    that names other columns, stops the job."""
    return spark.read.options(**CSV_OPTIONS, mode="FAILFAST", enforceSchema="false").schema(schema).csv(folder)


def write_example_files(examples: DataFrame, folder: str) -> None:
    """The same layout, for exports."""
    examples.write.options(**CSV_OPTIONS).csv(folder)
