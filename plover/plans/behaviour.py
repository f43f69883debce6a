"""How users move and return: ad transitions, retention, open sessions, ads that share users."""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plover.operators.asof import HOUR_US, asof_join
from plover.operators.joins import broadcast_lookup
from plover.operators.ranking import top_k_global, with_position
from plover.plans.clicks import SESSION_GAP_US, click_log, clicks_table, dedup_clicks, user_click_sessions, utc_day
from plover.plans.profiles import history, kept_records, profile_lines
from plover.session import materialize, ship_package

# Ads whose common users are counted together.
ADS_PER_BLOCK = 1_024
DAY_US = 24 * HOUR_US
MINUTE_US = HOUR_US // 60


def clicks_with_profile_at_time(spark: SparkSession, root: str) -> DataFrame:
    """Every accepted click with the profile that its user had at that moment."""
    clicks = clicks_table(spark, root, "file_name", "line_no", "event_ts", "user_id", "ad_id")
    versions = (history(kept_records(profile_lines(spark, root)))
                .select("user_id", F.col("valid_from").alias("profile_from"), "age", "sex", F.col("province").alias("profile_province")))
    return asof_join(clicks, versions, ["user_id"], "event_ts", "profile_from", ["profile_from", "age", "sex", "profile_province"])


def ad_transitions(distinct_clicks: DataFrame, gap_us: int = SESSION_GAP_US, bucket_us: int = HOUR_US) -> DataFrame:
    """How often a click on one ad directly follows one on another within ``gap_us``.

    Clicks at the same instant are taken in the order of their ads. Neighbours are
    found within each user and hour; the last click of an hour and the first one of
    the user's next active hour are then paired from one row per user and hour, so
    that no user's history is sorted in one task.
    """
    t = F.unix_micros("event_ts")
    clicks = distinct_clicks.select("user_id", t.alias("t"), "ad_id", F.floor(t / F.lit(bucket_us)).alias("hour"))
    here = Window.partitionBy("user_id", "hour").orderBy("t", "ad_id")
    order = F.struct("t", "ad_id")
    steps = materialize(clicks.select("user_id", "hour", order.alias("this"), F.lead(order).over(here).alias("next"),
                                      F.lag("t").over(here).isNull().alias("first")), "click-steps")

    def pairs(df: DataFrame) -> DataFrame:
        return (df.where(F.col("next.t") - F.col("this.t") <= gap_us)
                .groupBy("user_id", F.col("this.ad_id").alias("from_ad"), F.col("next.ad_id").alias("to_ad"))
                .agg(F.count(F.lit(1)).alias("n")))

    edges = (steps.where("first or next is null").groupBy("user_id", "hour")
             .agg(F.max(F.when(F.col("first"), F.col("this"))).alias("start"), F.max(F.when(F.col("next").isNull(), F.col("this"))).alias("end")))
    following = F.lead("start").over(Window.partitionBy("user_id").orderBy("hour"))
    across = edges.select("user_id", F.col("end").alias("this"), following.alias("next"))
    counted = (pairs(steps).unionByName(pairs(across)).groupBy("from_ad", "to_ad")
               .agg(F.sum("n").alias("n"), F.count_distinct("user_id").alias("users")))
    counted = materialize(counted, "ad-transitions")
    total = counted.groupBy("from_ad").agg(F.sum("n").alias("total"))
    return counted.join(total, "from_ad").select("from_ad", "to_ad", "n", "users", (F.col("n") / F.col("total")).alias("share"))


def next_ad_transitions(spark: SparkSession, root: str) -> DataFrame:
    """How often, and by how many users, a click on one ad directly follows another in a session."""
    return ad_transitions(dedup_clicks(click_log(spark, root)))


def retention(clicks: DataFrame) -> DataFrame:
    """Users per first active day, and how many are active how many days later.

    A user's active days are kept as bits, 64 days to a number. These merge with
    ``bit_or`` inside the tasks, so a crawler's clicks cost a few numbers.
    """
    day = F.unix_date(utc_day(F.col("event_ts")))
    active = (clicks.select("user_id", F.floor(day / 64).alias("block"), F.pmod(day, F.lit(64)).alias("bit"))
              .withColumn("bits", F.expr("shiftleft(1L, bit)"))
              .groupBy("user_id", "block").agg(F.bit_or("bits").alias("bits")))
    days = F.filter(F.transform(F.sequence(F.lit(0), F.lit(63)), lambda i: F.when(F.getbit("bits", i) == 1, F.col("block") * 64 + i)),
                    lambda d: d.isNotNull())
    users = active.groupBy("user_id").agg(F.array_sort(F.flatten(F.collect_list(days))).alias("days"))
    counted = (users.select(F.get("days", F.lit(0)).alias("first"), F.explode("days").alias("day"))
               .groupBy("first", (F.col("day") - F.col("first")).cast("int").alias("days_since"))
               .agg(F.count(F.lit(1)).alias("active_users")))
    # One row per pair of days; on the first day all users of the group are active.
    cohort = F.max(F.when(F.col("days_since") == 0, F.col("active_users"))).over(Window.partitionBy("first"))
    return (counted.withColumn("cohort_users", cohort)
            .select(F.date_from_unix_date(F.col("first").cast("int")).alias("first_day"), "days_since", "cohort_users", "active_users",
                    (F.col("active_users") / F.col("cohort_users")).alias("share")))


def user_retention_by_first_day(spark: SparkSession, root: str) -> DataFrame:
    """Of the users first seen on a day, how many click again one, two or more days later."""
    return retention(clicks_table(spark, root, "event_ts", "user_id"))


def open_sessions_peak(sessions: DataFrame, slot_us: int = MINUTE_US) -> DataFrame:
    """Per UTC day the most sessions open at one instant, and the first such instant.

    Both ends of a session count as open. Starts and ends are added up per instant, and
    these changes per slot of the day. A slot begins with the sum of the slots before it,
    so instants are put in order within slots only, never a whole day in one task.
    """
    start, end = F.unix_micros("session_start"), F.unix_micros("session_end")
    days = sessions.select(start.alias("start"), end.alias("end"), F.explode(F.sequence(
        F.unix_date(utc_day(F.col("session_start"))), F.unix_date(utc_day(F.col("session_end"))))).alias("day"))
    midnight = F.col("day").cast("bigint") * DAY_US
    opened = F.struct((F.greatest("start", midnight) - midnight).alias("at"), F.lit(1).alias("change"))
    closed = F.struct((F.least(F.col("end") + 1, midnight + DAY_US) - midnight).alias("at"), F.lit(-1).alias("change"))
    changes = materialize(days.select("day", F.explode(F.array(opened, closed)).alias("c"))
                          .groupBy("day", F.floor(F.col("c.at") / F.lit(slot_us)).alias("slot"), F.col("c.at").alias("at"))
                          .agg(F.sum("c.change").alias("change")), "session-changes")
    earlier = Window.partitionBy("day").orderBy("slot").rowsBetween(Window.unboundedPreceding, -1)
    slots = (changes.groupBy("day", "slot").agg(F.sum("change").alias("change"))
             .select("day", "slot", F.coalesce(F.sum("change").over(earlier), F.lit(0)).alias("before")))
    so_far = F.sum("change").over(Window.partitionBy("day", "slot").orderBy("at").rowsBetween(Window.unboundedPreceding, 0))
    open_now = broadcast_lookup(changes.withColumn("so_far", so_far), slots, ["day", "slot"])
    peak = F.max(F.struct((F.col("before") + F.col("so_far")).alias("open"), (-F.col("at")).alias("minus_at")))
    return (open_now.groupBy("day").agg(peak.alias("peak"))
            .select(F.date_from_unix_date("day").alias("day"), F.col("peak.open").alias("peak"),
                    F.timestamp_micros(midnight - F.col("peak.minus_at")).alias("peak_at")))


def peak_open_sessions_per_day(spark: SparkSession, root: str) -> DataFrame:
    """The highest number of sessions open at the same moment of each day, and when it was reached."""
    return open_sessions_peak(user_click_sessions(spark, root))


def _common_users(visits: DataFrame, lows: list[tuple[int, int]], size: int) -> DataFrame:
    """``(a, b, users)`` for ads ``a < b`` (numbers) of the given pairs of blocks.

    Users lie together in a task. It marks which of its users clicked which ads, a
    few thousand users at a time, and one matrix product counts all pairs of a block.
    """
    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals = {pair: np.zeros((size, size), dtype=np.int64) for pair in lows}

        def add(users: np.ndarray, ads: np.ndarray) -> None:
            rows = np.unique(users, return_inverse=True)[1]
            marks = {}
            for low in {low for pair in lows for low in pair}:
                own = (ads >= low) & (ads < low + size)
                marks[low] = np.zeros((rows.max() + 1, size), dtype=np.float32)
                marks[low][rows[own], ads[own] - low] = 1
            for (a, b), total in totals.items():
                total += (marks[a].T @ marks[b]).astype(np.int64)

        users = ads = np.empty(0, dtype=np.int64)
        for batch in batches:
            users = np.concatenate([users, batch.column(0).to_numpy()])
            ads = np.concatenate([ads, batch.column(1).to_numpy()])
            whole = int(np.searchsorted(users, users[-1])) if len(users) else 0  # the last user may go on
            if whole > 20_000:
                add(users[:whole], ads[:whole])
                users, ads = users[whole:], ads[whole:]
        if len(users):
            add(users, ads)
        for (a, b), total in totals.items():
            x, y = np.nonzero(np.triu(total, 1) if a == b else total)
            yield pa.RecordBatch.from_arrays([pa.array(x + a), pa.array(y + b), pa.array(total[x, y])], ["a", "b", "users"])

    return (visits.repartition("user_id").sortWithinPartitions("user_id").select("user_id", "number")
            .mapInArrow(count, "a bigint, b bigint, users bigint")
            .groupBy("a", "b").agg(F.sum("users").alias("users")))


def ad_pairs_by_shared_users(clicks: DataFrame, k: int = 100, block: int = ADS_PER_BLOCK) -> DataFrame:
    """The ``k`` pairs of ads that the most users clicked both of: ``(rnk, ad_a, ad_b, users)``.

    A pair has no more users than its rarer ad. Ads are therefore taken by falling
    number of users, in blocks, and the search ends before the first block whose ads
    have fewer users than the ``k``-th pair found so far. Pairs are counted, never
    listed per user, so a user who clicked every ad costs no more than one row each.
    """
    ship_package(clicks.sparkSession)
    visits = materialize(clicks.select("user_id", "ad_id").distinct(), "ad-visits")
    reach = visits.groupBy("ad_id").agg(F.count(F.lit(1)).alias("reach"))
    ads = materialize(with_position(reach, [F.desc("reach"), F.asc("ad_id")], "place").select("ad_id", "reach", (F.col("place") - 1).alias("number")), "ads-by-reach")
    numbered = materialize(visits.join(ads.select("ad_id", "number"), "ad_id").select("user_id", "number"), "numbered-visits")
    names = [ads.select(F.col("number").alias(n), F.col("ad_id").alias(f"ad_{n}")) for n in "ab"]

    best, low = None, 0
    while (widest := ads.where(F.col("number") == low).first()) is not None:
        if best is not None:
            least = best.agg(F.count(F.lit(1)), F.min("users")).first()
            if least[0] == k and widest.reach < least[1]:
                break
        for first in range(0, low + 1, block):
            pair = {first, low}
            inside = [(F.col("number") >= x) & (F.col("number") < x + block) for x in pair]
            counted = _common_users(numbered.where(inside[0] | inside[-1]), [(first, low)], block)
            found = (counted.join(names[0], "a").join(names[1], "b")
                     .select(F.least("ad_a", "ad_b").alias("ad_a"), F.greatest("ad_a", "ad_b").alias("ad_b"), "users"))
            found = found if best is None else found.unionByName(best)
            best = materialize(found.orderBy(F.desc("users"), "ad_a", "ad_b").limit(k), "best-ad-pairs")
        low += block
    if best is None:
        best = visits.select(F.col("ad_id").alias("ad_a"), F.col("ad_id").alias("ad_b"), F.lit(0).cast("bigint").alias("users"))
    return (top_k_global(best, [F.desc("users"), F.asc("ad_a"), F.asc("ad_b")], k).select("rnk", "ad_a", "ad_b", "users"))


def top_ad_pairs_by_shared_users(spark: SparkSession, root: str) -> DataFrame:
    """The 100 pairs of ads with the most users in common."""
    return ad_pairs_by_shared_users(clicks_table(spark, root, "user_id", "ad_id"))


def widest_joint_reach(clicks: DataFrame, k: int = 20) -> DataFrame:
    """Up to ``k`` ads, each chosen for the most users that the ones before it don't reach.

    A user is one row with the different ads clicked, so an array is never longer than
    the list of ads. Leaving out the users already reached is then a filter on that
    row: each choice reads the stored users once and shuffles only counts per ad.
    """
    users = materialize(clicks.select("user_id", "ad_id").distinct().groupBy("user_id")
                        .agg(F.collect_list("ad_id").alias("ads")), "ads-per-user")

    def reach(df: DataFrame) -> DataFrame:
        return df.select(F.explode("ads").alias("ad_id")).groupBy("ad_id").agg(F.count(F.lit(1)).alias("users"))

    chosen: list[tuple[int, str, int, int]] = []
    left, reached = users, 0
    while len(chosen) < k and (best := reach(left).orderBy(F.desc("users"), "ad_id").first()):
        reached += best.users
        chosen.append((len(chosen) + 1, best.ad_id, best.users, reached))
        left = users.where(~F.arrays_overlap("ads", F.array(*[F.lit(ad) for _, ad, _, _ in chosen])))
    places = users.sparkSession.createDataFrame(chosen, "rnk int, ad_id string, new_users bigint, reached bigint")
    return reach(users).join(F.broadcast(places), "ad_id").select("rnk", "ad_id", "users", "new_users", "reached")


def ads_with_widest_joint_reach(spark: SparkSession, root: str) -> DataFrame:
    """The 20 ads to book so that together they reach as many different users as possible."""
    return widest_joint_reach(clicks_table(spark, root, "user_id", "ad_id"))
