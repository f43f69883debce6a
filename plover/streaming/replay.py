"""Running the streaming jobs over a stored table, to backfill their outputs.

The table is landed in arrival order, one chunk at a time, and the stream runs
on what has landed before the next chunk comes. Every run but the first
restarts from the checkpoint of the one before it, as after a stop.
"""

from __future__ import annotations

from collections.abc import Callable

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plover.session import new_run_dir
from plover.sources.tables import read_table
from plover.streaming import clicks, profiles
from plover.streaming.sources import log_stream, profile_stream

CHUNKS = 4


def replay(spark: SparkSession, table: DataFrame, arrival: str, landing: str,
           start: Callable[[], StreamingQuery], chunks: int = CHUNKS) -> None:
    """Land ``table`` in ``chunks`` parts by its ``arrival`` time and run the stream after each."""
    at = F.unix_micros(arrival)
    shares = [i / chunks for i in range(1, chunks)]
    bounds = table.select(at.alias("at")).approxQuantile("at", shares, 0.01)
    chunk = sum((F.coalesce((at > b).cast("int"), F.lit(0)) for b in bounds), F.lit(0))
    for i in range(chunks):
        table.where(chunk == i).write.mode("errorifexists").parquet(f"{landing}/chunk-{i:04d}")
        start().awaitTermination()


def _replay_log(spark: SparkSession, root: str, job: str,
                start: Callable[[DataFrame, str], StreamingQuery]) -> str:
    out = new_run_dir(spark, f"stream-{job}")
    replay(spark, read_table(spark, root, "agent_log"), "arrived_at", f"{out}/landing",
           lambda: start(log_stream(spark, f"{out}/landing", None), out))
    return out


def top_ads_per_province(spark: SparkSession, root: str) -> DataFrame:
    """The most-clicked ads of each province, kept current by the stream."""
    out = _replay_log(spark, root, "top-ads", lambda log, out: clicks.start_top_ads(
        log, f"{out}/top_ads", f"{out}/checkpoint"))
    return clicks.read_top_ads(spark, f"{out}/top_ads")


def ingest_click_log(spark: SparkSession, root: str) -> DataFrame:
    """The click table that the ingest stream fills."""
    out = _replay_log(spark, root, "ingest", lambda log, out: clicks.start_ingest(
        log, f"{out}/clicks", f"{out}/checkpoint"))
    return clicks.read_ingested(spark, f"{out}/clicks")


def hourly_clicks_per_province(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per hour and province; the log has ended, so every hour is final."""
    out = _replay_log(spark, root, "hourly", lambda log, out: clicks.start_hourly_clicks(
        log, f"{out}/hourly", f"{out}/checkpoint"))
    return clicks.read_hourly_clicks(spark, f"{out}/hourly", ended=True)


def dedup_click_lines(spark: SparkSession, root: str) -> DataFrame:
    """Each distinct click line once."""
    out = _replay_log(spark, root, "dedup", lambda log, out: clicks.start_dedup(
        log, f"{out}/dedup", f"{out}/checkpoint"))
    return clicks.read_dedup(spark, f"{out}/dedup")


def user_click_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Users' click sessions, kept current by the stream."""
    out = _replay_log(spark, root, "sessions", lambda log, out: clicks.start_sessions(
        log, f"{out}/sessions", f"{out}/checkpoint"))
    return clicks.read_sessions(spark, f"{out}/sessions")


def upsert_user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Current profiles, merged as deliveries arrive."""
    out = new_run_dir(spark, "stream-profiles")
    replay(spark, read_table(spark, root, "profile_lines"), "received_at", f"{out}/landing",
           lambda: profiles.start_profile_upsert(profile_stream(spark, f"{out}/landing", None),
                                                 f"{out}/current", f"{out}/records", f"{out}/checkpoint"))
    return profiles.read_current_profiles(spark, f"{out}/current")
