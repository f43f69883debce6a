"""Streaming sources: new files landing in a folder, read in arrival order.

The file source lists the folder each trigger, takes files it has not seen
(oldest first), and records them in the checkpoint, so a restarted query
neither re-reads nor skips files.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from plover.sources.tables import TABLE_SCHEMAS


def landing_stream(spark: SparkSession, folder: str, table: str,
                   files_per_trigger: int | None = 1) -> DataFrame:
    """Stream Parquet files of ``table``'s layout as they land in ``folder``.

    Files may land in sub-folders too. ``files_per_trigger=None`` takes all
    files that have landed at once.
    """
    reader = spark.readStream.schema(TABLE_SCHEMAS[table]).option("recursiveFileLookup", "true")
    if files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", files_per_trigger)
    return reader.parquet(folder)


def log_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = 1) -> DataFrame:
    """Raw click-log rows (``file_name, line_no, arrived_at, line``) as they land."""
    return landing_stream(spark, folder, "agent_log", files_per_trigger)


def profile_stream(spark: SparkSession, folder: str, files_per_trigger: int | None = 1) -> DataFrame:
    """Profile deliveries (``line_id, received_at, body``) as they land."""
    return landing_stream(spark, folder, "profile_lines", files_per_trigger)
