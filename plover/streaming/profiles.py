"""Streaming profile upserts: deliveries merged into the current-profile table
as they arrive."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.types import StructType

from plover.plans.profiles import PROFILE_COLUMNS, latest_per_user, load, merge_profiles
from plover.sinks.versions import hash_part, merge_parts, read_parts

PROFILE_SCHEMA = ("user_id bigint, name string, age int, sex string, province string, "
                  "updated_at timestamp, tags array<string>, line_id bigint, record_no int")


def start_profile_upsert(stream: DataFrame, table_dir: str, records_dir: str, checkpoint: str,
                         available_now: bool = True) -> StreamingQuery:
    """Merge each micro-batch of deliveries into the current-profile table.

    Each batch is loaded into the record table (kept records plus a
    quarantine of invalid deliveries and rejected records). The latest record
    of each user in it is then merged into the profile table, whose parts hold
    users by a hash of their id: only parts with a touched user are read and
    rewritten. The merge keeps the latest ``updated_at`` (ties to larger line
    and record numbers), so late deliveries cannot replace a newer version, and
    a batch replayed after a failure changes nothing.
    """
    schema = StructType.fromDDL(PROFILE_SCHEMA)

    def run(batch: DataFrame, epoch: int) -> None:
        spark = batch.sparkSession
        load(batch, records_dir, batch=str(epoch))
        records = (spark.read.parquet(records_dir)
                   .where((F.col("batch") == str(epoch)) & (F.col("outcome") == "kept"))
                   .withColumn("record_no", F.col("record_no").cast("int"))
                   .select(*PROFILE_COLUMNS))
        merge_parts(spark, table_dir, schema, hash_part("user_id"), latest_per_user(records), merge_profiles)

    writer = (stream.writeStream.option("checkpointLocation", checkpoint).foreachBatch(run))
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime="30 seconds")
    return writer.start()


def read_current_profiles(spark: SparkSession, table_dir: str) -> DataFrame:
    """The current-profile table: one row per user."""
    return read_parts(spark, table_dir, StructType.fromDDL(PROFILE_SCHEMA))
