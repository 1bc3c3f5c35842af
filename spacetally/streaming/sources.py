"""Streaming reads of landed tables."""

from __future__ import annotations

import posixpath

from pyspark.sql import DataFrame, SparkSession

from spacetally.session import is_directory
from spacetally.sources.tables import table_path


def stream_table(spark: SparkSession, root: str, name: str, max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the files of table ``name`` under ``root``.

    A table may be a folder of Parquet files (each landing adds files) or a
    single file; a single file is streamed from its folder with a glob filter
    on its name. The schema is taken from the table as it is now.
    """
    path = table_path(root, name)
    schema = spark.read.parquet(path).schema
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    if is_directory(spark, path):
        return reader.parquet(path)
    return reader.option("pathGlobFilter", posixpath.basename(path)).parquet(posixpath.dirname(path))
