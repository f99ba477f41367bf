"""Named jobs over a folder of stored tables.

Each job is a function ``(spark, base) -> DataFrame`` where ``base`` is the
folder holding the tables as ``<name>.parquet``. Jobs compose the sources and
operators; their parameters default to the values operations use and can be
passed by keyword.
"""
