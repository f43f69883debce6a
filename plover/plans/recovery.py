"""Clicks that ingest set aside only for how their line is written."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.functions.clicklog import CLICK_COLUMNS, recoverable_clicks
from plover.plans.clicks import click_log, ingest
from plover.session import materialize, new_run_dir


def recover(spark: SparkSession, table: str, batch: str = "0") -> DataFrame:
    """Take the clicks that can be read after all out of quarantine, into the click table.

    ``table`` is a folder written by ``ingest``. Recovered rows stay where the rejected
    ones lie, with their typed fields filled in; that is what makes them clicks. So one
    replaced partition moves them from one table to the other, and running this again
    gives the same rows. Returns the recovered rows of the batch with the reason for
    which each had been rejected.
    """
    rejected = (spark.read.parquet(table).where((F.col("batch") == batch) & (F.col("outcome") == "rejected"))
                .select("file_name", "line_no", "arrived_at", "line", "reason"))
    read = materialize(recoverable_clicks(rejected), "read-again")
    (read.select(*CLICK_COLUMNS, "line", "reason", F.lit(batch).alias("batch"), F.lit("rejected").alias("outcome"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch", "outcome").parquet(table))
    return read.where(F.col("event_ts").isNotNull()).select(*CLICK_COLUMNS, "reason")


def recover_rejected_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the log into fresh tables, recover what can be, and return those clicks."""
    table = new_run_dir(spark, "ingest")
    ingest(click_log(spark, root), table)
    return recover(spark, table)
