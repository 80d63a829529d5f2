"""Raw probe log files as ``(path, line_no, value)`` rows.

A large file is read by many tasks, each of which knows only its own part. Lines are first numbered
within each part; the lines of the parts before it are then added. Line ends are ``\\n``; a ``\\r``
before it stays in the line. ``scan_lines`` removes a byte-order mark that is left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from ..session import staged


def read_log_files(spark: SparkSession, paths: str | list[str]) -> DataFrame:
    """Log lines of the text files at ``paths`` (files, folders or globs).

    The lines are written once to the shared work folder, so that each keeps the place at which it
    was read, however often files are cut anew.
    """
    lines = spark.read.option("lineSep", "\n").text(paths).select(
        F.col("_metadata.file_path").alias("path"), F.col("_metadata.file_block_start").alias("part"), F.monotonically_increasing_id().alias("at"), "value"
    )
    lines = staged(lines, "log_lines")
    parts = lines.groupBy("path", "part").agg(F.min("at").alias("first"), F.count("*").alias("n"))
    before = Window.partitionBy("path").orderBy("part").rowsBetween(Window.unboundedPreceding, -1)
    starts = parts.select("path", "part", (F.coalesce(F.sum("n").over(before), F.lit(0)) - F.col("first") + 1).alias("start"))
    return lines.join(starts, ["path", "part"]).select("path", (F.col("at") + F.col("start")).alias("line_no"), "value")


def stream_log_files(spark: SparkSession, folder: str, *, max_files_per_trigger: int | None = None) -> DataFrame:
    """Log lines of text files as they land in ``folder``, as a stream. Each file is read by one
    task, since a stream can't look at a file's other parts."""
    reader = spark.readStream.option("wholetext", True)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    files = reader.text(folder).withColumn("_path", F.col("_metadata.file_path"))
    # Only the newline that ends the file is dropped (\z is the true end of
    # input; $ would also match before it and eat a trailing blank line).
    body = F.regexp_replace(F.col("value"), "\n\\z", "")
    lines = files.select(F.col("_path").alias("path"), F.posexplode(F.split(body, "\n")).alias("_pos", "value"))
    return lines.select("path", (F.col("_pos") + 1).cast("bigint").alias("line_no"), "value")
