"""Clicks that advertisers pay for: repeats by one user within a day are charged once."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.operators.joins import broadcast_lookup
from plover.plans.clicks import ad_catalog, click_log, dedup_clicks, utc_day
from plover.session import materialize

CHARGE_INTERVAL_US = 24 * 3600 * 1_000_000
# Clicks of one user on one ad that are gone through in one row.
CLICKS_AT_ONCE = 4_096


def billed_clicks(clicks: DataFrame, interval_us: int = CHARGE_INTERVAL_US, at_once: int = CLICKS_AT_ONCE) -> DataFrame:
    """The instants ``(user_id, ad_id, t)``, in microseconds, at which a click is billed.

    A user's first click on an ad is billed, and then always the first one that comes
    ``interval_us`` or more after the last billed one. Up to ``at_once`` clicks of a user
    on an ad are gone through in order within a row. Where there are more, such as a
    crawler's, each billed click is found as a minimum, which is taken inside the tasks
    first, so that no task has to hold or sort them. This takes a pass over those clicks
    for each billed one, thus at most one for each day of the log.
    """
    pair = ["user_id", "ad_id"]
    instants = materialize(clicks.select(*pair, F.unix_micros("event_ts").alias("t")).distinct(), "click-instants")
    crowded = materialize(instants.groupBy(*pair).count().where(F.col("count") > at_once).select(*pair), "crowded-pairs")

    def bill(billed: Column, t: Column) -> Column:
        due = t >= F.get(billed, F.size(billed) - 1) + interval_us
        return F.when(F.coalesce(due, F.lit(True)), F.concat(billed, F.array(t))).otherwise(billed)

    in_order = F.array_sort(F.collect_list("t"))
    found = (broadcast_lookup(instants, crowded, pair, "left_anti").groupBy(*pair).agg(in_order.alias("times"))
             .select(*pair, F.explode(F.aggregate("times", F.array().cast("array<bigint>"), bill)).alias("t")))

    many = broadcast_lookup(instants, crowded, pair, "left_semi")
    last = materialize(many.groupBy(*pair).agg(F.min("t").alias("t")), "billed-clicks")
    while not last.isEmpty():
        found = found.unionByName(last)
        later = (broadcast_lookup(many, last.withColumnRenamed("t", "billed"), pair)
                 .where(F.col("t") >= F.col("billed") + interval_us))
        last = materialize(later.groupBy(*pair).agg(F.min("t").alias("t")), "billed-clicks")
    return found


def clicks_to_bill(distinct_clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per day and catalogued ad, the distinct clicks and how many of them are billed."""
    clicks = materialize(broadcast_lookup(distinct_clicks.select("user_id", "ad_id", "event_ts"),
                                          catalog.select("ad_id", "advertiser"), "ad_id"), "catalogued-clicks")
    counted = (clicks.groupBy(utc_day(F.col("event_ts")).alias("day"), "ad_id", "advertiser")
               .agg(F.count(F.lit(1)).alias("clicks")))
    billed = (billed_clicks(clicks).groupBy(utc_day(F.timestamp_micros("t")).alias("day"), "ad_id")
              .agg(F.count(F.lit(1)).alias("billed")))
    return (counted.join(billed, ["day", "ad_id"], "left")
            .select("day", "ad_id", "advertiser", "clicks", F.coalesce("billed", F.lit(0)).alias("billed")))


def billable_clicks_per_ad(spark: SparkSession, root: str) -> DataFrame:
    """What each advertiser pays for: billed clicks per day and ad."""
    return clicks_to_bill(dedup_clicks(click_log(spark, root)), ad_catalog(spark, root))
