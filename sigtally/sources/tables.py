"""Reading the landed Parquet tables a job works from."""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession


def table_path(folder: str, name: str) -> str:
    return os.path.join(folder, f"{name}.parquet")


def read_table(spark: SparkSession, folder: str, name: str) -> DataFrame:
    """The table ``name`` stored as ``<folder>/<name>.parquet``."""
    return spark.read.parquet(table_path(folder, name))


def read_written(spark: SparkSession, path: str, schema: str) -> DataFrame:
    """The Parquet table that a job wrote at ``path``; without rows if it wrote nothing."""
    try:
        return spark.read.schema(schema).parquet(path)
    except AnalysisException as missing:
        if missing.getCondition() != "PATH_NOT_FOUND":
            raise
        return spark.createDataFrame([], schema)


def stream_table(spark: SparkSession, folder: str, name: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """The files of table ``name`` in ``folder`` as a file stream: files that land
    later are picked up by later micro-batches. The table is one file or a folder."""
    reader = spark.readStream.schema(read_table(spark, folder, name).schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    # As a pattern, the path may name a single file too.
    return reader.parquet(os.path.join(folder, f"{name}[.]parquet"))


def stream_folder(spark: SparkSession, folder: str, schema, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Every Parquet file landing in ``folder`` as a file stream, oldest first."""
    reader = spark.readStream.schema(schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(folder)
