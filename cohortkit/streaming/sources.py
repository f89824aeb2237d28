"""Streaming readers for the business tables."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from cohortkit.sources.tables import SCHEMAS


def read_stream(spark: SparkSession, folder: str, name: str,
                max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files of table ``name`` landing in ``folder``, with its declared schema.

    The table may be one file, several files or folders of part files, named ``<name>.parquet`` or
    ``<name>-<anything>.parquet``; if there is none yet, this raises an error. Files are taken oldest first (the
    order they arrived). ``max_files_per_trigger`` bounds the size of one micro-batch.
    """
    path = f"{folder.rstrip('/')}/{name}{{,-*}}.parquet"
    spark.read.schema(SCHEMAS[name]).parquet(path)  # fails if nothing matches; a stream would wait
    reader = spark.readStream.schema(SCHEMAS[name]).option("latestFirst", "false")
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", str(max_files_per_trigger))
    return reader.parquet(path)
