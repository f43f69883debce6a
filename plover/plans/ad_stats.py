"""Daily clicks and users per ad, kept current by merging in newly arrived log rows.

Users can't be added up: one who returns in a later batch must not count twice. So the
distinct clicks are kept as well, by event day. A batch adds those it has that are new,
and the days it touches are counted anew from them; all other days stay as they are.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plover.functions.clicklog import classify_lines, select_where
from plover.plans.clicks import click_log, utc_day
from plover.session import materialize, new_run_dir
from plover.sinks.versions import merge_parts

STATS = (T.StructType().add("day", "date").add("province", "string").add("ad_id", "string")
         .add("clicks", "long").add("users", "long"))
CLICKS = "province string, ad_id string, user_id bigint, click binary, day date"


def daily_clicks(log: DataFrame) -> DataFrame:
    """Distinct clicks with their event day; ``click`` is a digest of the whole line."""
    clicks = select_where(classify_lines(log), F.col("reason").isNull(), ["event_ts", "province", "ad_id", "user_id", "line"])
    return clicks.select("province", "ad_id", "user_id", F.unhex(F.sha2("line", 256)).alias("click"),
                         utc_day(F.col("event_ts")).alias("day")).distinct()


def merge_clicks(spark: SparkSession, table: str, log: DataFrame) -> DataFrame:
    """Merge log rows into the statistics in folder ``table`` and return them.

    Clicks that an earlier batch had are passed over, whether they were re-sent or
    the batch runs again. If a run stops after it has stored clicks, the next run
    of the same batch completes the statistics.
    """
    store = f"{table}/clicks"
    spark.createDataFrame([], CLICKS).write.mode("append").partitionBy("day").parquet(store)
    batch = materialize(daily_clicks(log), "batch-clicks")
    days = batch.select("day").distinct()
    touched = [r[0] for r in days.collect()]  # one value per event day
    if touched:
        known = spark.read.schema(CLICKS).parquet(store).where(F.col("day").isin(touched)).select("day", "click")
        (batch.join(known, ["day", "click"], "left_anti").hint("rebalance", F.col("day"))
         .write.mode("append").partitionBy("day").parquet(store))
    stored = spark.read.schema(CLICKS).parquet(store).where(F.col("day").isin(touched or [None]))
    counted = (stored.groupBy("day", "province", "ad_id")
               .agg(F.count(F.lit(1)).alias("clicks"), F.count_distinct("user_id").alias("users")))
    return merge_parts(spark, f"{table}/stats", STATS, F.col("day"), counted, lambda current, counted: counted)


def merge_daily_ad_stats(spark: SparkSession, root: str, table: str | None = None, batches: int = 3) -> DataFrame:
    """Load the log in batches by arrival time into the statistics in folder ``table``.

    By default the table is a new one in the shared scratch space.
    """
    log = click_log(spark, root)
    table = table or new_run_dir(spark, "daily-ad-stats")
    first, last = log.agg(F.unix_micros(F.min("arrived_at")), F.unix_micros(F.max("arrived_at"))).first()
    stats = None
    for i in range(batches):
        low, high = (F.timestamp_micros(F.lit((first or 0) + ((last or 0) - (first or 0) + 1) * j // batches)) for j in (i, i + 1))
        stats = merge_clicks(spark, table, log.where((F.col("arrived_at") >= low) & (F.col("arrived_at") < high)))
    return stats
