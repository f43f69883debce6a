"""Streaming click-log jobs.

Each ``start_*`` function takes a streaming DataFrame of raw log rows (see
``plover.streaming.sources.log_stream``), starts a query with its progress in
``checkpoint`` and returns the ``StreamingQuery``. Sinks are written per
micro-batch into a ``batch=<epoch>`` partition with dynamic overwrite, so a
batch replayed after a failure replaces its own output: across stops and
restarts every row is written exactly once. ``read_*`` functions give the
current contents of each output.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from plover.functions.clicklog import CLICK_COLUMNS, accepted_clicks, accepted_with_line, province_ad_pairs
from plover.operators.ranking import top_k_per_group
from plover.plans.clicks import (SESSION_GAP_US, best_copies, ingest, ingested_clicks,
                                 ingested_quarantine, stitch_sessions, utc_day)
from plover.streaming.session_state import OUTPUT_SCHEMA

HOUR_US = 3600 * 1_000_000
TWO_HOURS_US = 2 * HOUR_US
# With RocksDB the state may outgrow the memory, and a trigger stores its changes only.
_KEYED_STATE = {
    "spark.sql.streaming.stateStore.providerClass":
        "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
    "spark.sql.streaming.stateStore.rocksdb.changelogCheckpointing.enabled": "true",
}


def _start(stream: DataFrame, fn, checkpoint: str, mode: str = "append",
           available_now: bool = True) -> StreamingQuery:
    writer = stream.writeStream.outputMode(mode).option("checkpointLocation", checkpoint).foreachBatch(fn)
    if available_now:
        writer = writer.trigger(availableNow=True)
    else:
        writer = writer.trigger(processingTime="30 seconds")
    return writer.start()


def _overwrite_batch(df: DataFrame, path: str, epoch: int, partition_by: tuple[str, ...] = ()) -> None:
    (df.withColumn("batch", F.lit(int(epoch)).cast("bigint"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch", *partition_by).parquet(path))


# ---------------------------------------------------------------------------
# Ingest


def start_ingest(stream: DataFrame, out_dir: str, checkpoint: str,
                 available_now: bool = True) -> StreamingQuery:
    """Append each micro-batch's accepted rows to the click table and its
    rejected rows (with reason) to the quarantine, exactly once."""
    def run(batch: DataFrame, epoch: int) -> None:
        ingest(batch, out_dir, batch=str(epoch))

    return _start(stream, run, checkpoint, available_now=available_now)


def read_ingested(spark: SparkSession, out_dir: str) -> DataFrame:
    return ingested_clicks(spark, out_dir)


def read_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    return ingested_quarantine(spark, out_dir)


# ---------------------------------------------------------------------------
# Top ads per province


def start_top_ads(stream: DataFrame, result_dir: str, checkpoint: str, k: int = 3,
                  available_now: bool = True) -> StreamingQuery:
    """Keep each province's top ``k`` ads current as log files arrive.

    Click counts per (province, ad) live in the query's state store (one row
    per pair, restored from the checkpoint on restart). After each trigger
    the ranking is recomputed from the full counts and written as a new
    snapshot of the result table.
    """
    counts = (province_ad_pairs(stream).groupBy("province", "ad")
              .agg(F.count(F.lit(1)).alias("clicks")))

    def run(batch: DataFrame, epoch: int) -> None:
        ranked = (top_k_per_group(batch, ["province"], [F.desc("clicks"), F.asc("ad")], k)
                  .select("province", "ad", "clicks", "rnk"))
        _overwrite_batch(ranked, result_dir, epoch)

    return _start(counts, run, checkpoint, mode="complete", available_now=available_now)


def read_top_ads(spark: SparkSession, result_dir: str) -> DataFrame:
    """The latest snapshot of the top-ads table."""
    snaps = spark.read.parquet(result_dir)
    latest = snaps.agg(F.max("batch")).scalar()
    return snaps.where(F.col("batch") == latest).select("province", "ad", "clicks", "rnk")


# ---------------------------------------------------------------------------
# Hourly clicks per province


def start_hourly_clicks(stream: DataFrame, out_dir: str, checkpoint: str,
                        available_now: bool = True) -> StreamingQuery:
    """Hourly click counts per province, leaving out rows that arrive more
    than two hours after their event time.

    Lateness is judged per row (``arrived_at - event_ts``), so the counts do
    not depend on how rows are batched, and a line dated in the future cannot
    push out the lines after it. Each trigger stores the counts of its own
    rows; ``read_hourly_clicks`` adds them up.
    """
    in_time = F.unix_micros("arrived_at") - F.unix_micros("event_ts") <= TWO_HOURS_US

    def run(batch: DataFrame, epoch: int) -> None:
        counts = (accepted_clicks(batch)
                  .groupBy(F.window("event_ts", "1 hour")["start"].alias("window_start"), "province")
                  .agg(F.count_if(in_time).alias("clicks"), F.max("arrived_at").alias("last_arrival")))
        _overwrite_batch(counts, out_dir, epoch)

    return _start(stream, run, checkpoint, available_now=available_now)


def read_hourly_clicks(spark: SparkSession, out_dir: str, ended: bool = False) -> DataFrame:
    """Counts of the hours that can no longer change.

    An hour is final once a line has arrived two hours or more after its end,
    as files land in order of arrival. When the log has ``ended``, every hour is.
    """
    parts = spark.read.parquet(out_dir)
    hours = (parts.groupBy("window_start", "province").agg(F.sum("clicks").alias("clicks"))
             .where(F.col("clicks") > 0))
    if ended:
        return hours
    latest = parts.agg(F.max(F.unix_micros("last_arrival"))).first()[0]
    final_at = F.unix_micros("window_start") + HOUR_US + TWO_HOURS_US
    return hours.where(final_at <= F.lit(latest))


# ---------------------------------------------------------------------------
# De-duplication


def dedup_batch(batch: DataFrame, epoch: int, out_dir: str, schema) -> DataFrame:
    """Write the lines of ``batch`` not passed on before into ``out_dir`` (as
    this epoch's partition) and return them.

    Copies of a line share its event time, so the table is partitioned by
    event day and only the days the batch's lines fall on are checked. Within
    the batch the earliest-arriving copy is kept (ties to the smallest file
    and line number).
    """
    spark = batch.sparkSession
    best = best_copies(batch).withColumn("day", utc_day(F.col("event_ts")))
    days = [r[0] for r in best.select("day").distinct().collect()]
    fresh = best
    if days:
        seen = (spark.read.schema(schema).parquet(out_dir)
                .where(F.col("day").isin(days) & (F.col("batch") != epoch))
                .select("day", "line"))
        fresh = best.join(seen, ["day", "line"], "left_anti")
    _overwrite_batch(fresh, out_dir, epoch, ("day",))
    return spark.read.schema(schema).parquet(out_dir).where(F.col("batch") == epoch)


def _dedup_schema(stream: DataFrame, out_dir: str):
    sample = best_copies(stream).withColumn("day", utc_day(F.col("event_ts")))
    return ensure_table(stream.sparkSession, out_dir, sample.schema, ("day",))


def start_dedup(stream: DataFrame, out_dir: str, checkpoint: str,
                available_now: bool = True) -> StreamingQuery:
    """Pass each distinct accepted line on once, even when copies arrive
    hours or days apart (see ``dedup_batch``)."""
    schema = _dedup_schema(stream, out_dir)

    def run(batch: DataFrame, epoch: int) -> None:
        dedup_batch(batch, epoch, out_dir, schema)

    return _start(stream, run, checkpoint, available_now=available_now)


def read_dedup(spark: SparkSession, out_dir: str) -> DataFrame:
    return spark.read.parquet(out_dir).select(*CLICK_COLUMNS)


# ---------------------------------------------------------------------------
# Sessions


def start_sessions(stream: DataFrame, parts_dir: str, checkpoint: str,
                   gap_us: int = SESSION_GAP_US, available_now: bool = True) -> StreamingQuery:
    """Keep users' click sessions current as the log streams in.

    Clicks of one user in the same span of ``gap_us`` belong to one session,
    whatever lies between them, so a span's part of a session is its first and
    last click, their number and the ads: a plain aggregate. The state store
    holds it for every user and span, beside the lines seen so far, so that
    copies count once. A trigger reads and writes only the spans its new clicks
    fall in, however late they are, and stores their parts in ``parts_dir``;
    ``read_sessions`` joins them to sessions.
    """
    spark = stream.sparkSession
    ensure_table(spark, parts_dir, OUTPUT_SCHEMA)
    at = F.unix_micros("event_ts")
    fresh = accepted_with_line(stream).dropDuplicates(["line"])
    parts = (fresh.select("user_id", F.floor(at / F.lit(max(gap_us, 1))).alias("span"), at.alias("at"), "ad_id")
             .groupBy("user_id", "span")
             .agg(F.min("at").alias("s"), F.max("at").alias("e"), F.count(F.lit(1)).alias("n"),
                  F.collect_set("ad_id").alias("ads"))
             .select("user_id", "span", F.lit(0).cast("bigint").alias("since"),
                     F.array(F.struct("s", "e", "n", "ads")).alias("sessions")))

    def run(batch: DataFrame, epoch: int) -> None:
        _overwrite_batch(batch, parts_dir, epoch)

    # A query takes the settings of its start along; others keep their own.
    # Each part of the state is a store of its own, so there are as many as cores.
    settings = _KEYED_STATE | {"spark.sql.shuffle.partitions": str(spark.sparkContext.defaultParallelism)}
    before = {key: spark.conf.get(key, None) for key in settings}
    try:
        for key, value in settings.items():
            spark.conf.set(key, value)
        return _start(parts, run, checkpoint, mode="update", available_now=available_now)
    finally:
        for key, value in before.items():
            if value is None:
                spark.conf.unset(key)
            else:
                spark.conf.set(key, value)


def read_sessions(spark: SparkSession, parts_dir: str, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """Current sessions, from the latest state of every user's spans."""
    spans = (spark.read.schema(f"{OUTPUT_SCHEMA}, batch bigint").parquet(parts_dir)
             .groupBy("user_id", "span", "since")
             .agg(F.max_by("sessions", "batch").alias("sessions")))
    parts = spans.select("user_id", F.inline("sessions"))
    return stitch_sessions(parts.withColumns({c: F.timestamp_micros(c) for c in ("s", "e")}), gap_us)


def ensure_table(spark: SparkSession, path: str, schema, partition_by: tuple[str, ...] = ()):
    """Create an empty batch-partitioned table at ``path`` unless one exists
    (appending no rows leaves an existing table unchanged). Returns the
    table's schema, ``batch`` included, for readers: an empty table has no
    data files to infer it from."""
    empty = spark.createDataFrame([], schema).withColumn("batch", F.lit(None).cast("bigint"))
    empty.write.mode("append").partitionBy("batch", *partition_by).parquet(path)
    return empty.schema
