"""Click-log jobs: ingest, quarantine, de-duplication and click reports.

Every job reads the raw ``agent_log`` table (``file_name, line_no, arrived_at,
line``) and parses it with ``plover.functions.clicklog``. Two parsings exist:

- *well-formed* lines (at least five fields) feed the province/ad click
  counts, which never read ``ts`` or ``user``;
- *accepted* lines (well-formed, valid millisecond ``ts``, 64-bit ``user``)
  form the typed click table that every other report uses.

Functions named after a report take ``(spark, root)`` where ``root`` is the
folder holding the tables; the DataFrame-level building blocks beside them
take and return DataFrames.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plover.functions.clicklog import (CLICK_COLUMNS, accepted_clicks, accepted_with_line,
                                       classify_lines, nfc, positional_fields, province_ad_pairs,
                                       rejected_lines, render_click_line)
from plover.operators.aggregates import count_by_key
from plover.operators.joins import broadcast_lookup
from plover.operators.layout import coalesce_partitions, rebalance, with_partition_id
from plover.operators.metrics import observe
from plover.operators.ranking import top_k_per_group, with_position
from plover.operators.sampling import sample_rows
from plover.session import materialize, new_run_dir, ship_package
from plover.sinks.files import write_text_lines
from plover.sources.tables import read_table
from plover.sources.text import read_text

TWO_HOURS_US = 2 * 3600 * 1_000_000
SESSION_GAP_US = 30 * 60 * 1_000_000


def raw_click_log(spark: SparkSession, root: str) -> DataFrame:
    """The log table as read, one partition per file split."""
    return read_table(spark, root, "agent_log")


def click_log(spark: SparkSession, root: str) -> DataFrame:
    return raw_click_log(spark, root)


def clicks_table(spark: SparkSession, root: str, *columns: str) -> DataFrame:
    """Typed clicks of the log under ``root`` (accepted rows, repeats kept):
    the named columns, or all."""
    return accepted_clicks(click_log(spark, root), list(columns))


def ad_catalog(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "ad_catalog")


def utc_day(ts: Column) -> Column:
    """UTC calendar date of an instant, independent of the session time zone."""
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


# ---------------------------------------------------------------------------
# Flagship: top ads per province


def rank_top_ads(log: DataFrame, k: int = 3) -> DataFrame:
    """The ``k`` most-clicked ads of each province from raw log rows.

    Clicks per (province, ad) are counted with a partial aggregate before the
    shuffle, then ranked by clicks descending and ad ascending (code points)
    with a per-province top-k that also runs partially before its shuffle.
    """
    counts = count_by_key(province_ad_pairs(log), ["province", "ad"], "clicks")
    return (top_k_per_group(counts, ["province"], [F.desc("clicks"), F.asc("ad")], k)
            .select("province", "ad", "clicks", "rnk"))


def top_ads_per_province(spark: SparkSession, root: str, k: int = 3,
                         out_path: str | None = None) -> DataFrame:
    """Flagship report: the three most-clicked ads in each province.

    Reads the raw log lines, skips malformed ones, writes the result table
    to ``out_path`` (by default a fresh folder in the shared scratch space)
    and returns it.
    """
    out = out_path or new_run_dir(spark, "top-ads")
    rank_top_ads(click_log(spark, root), k).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def top_ads_from_text(spark: SparkSession, path: str, out_path: str, k: int = 3,
                      min_partitions: int | None = None, line_sep: str | None = None) -> DataFrame:
    """Run the flagship on plain-text log files and write the result table.

    Lines are read as text (one row per line), malformed lines are skipped,
    and the ranked result is written as Parquet to ``out_path``.
    """
    lines = read_text(spark, path, min_partitions, line_sep).withColumnRenamed("value", "line")
    result = rank_top_ads(lines, k)
    result.write.mode("errorifexists").parquet(out_path)
    return spark.read.parquet(out_path)


def ad_counts_nested(log: DataFrame) -> DataFrame:
    """Per province, every (ad, clicks) pair ordered by clicks desc, ad asc."""
    counts = count_by_key(province_ad_pairs(log), ["province", "ad"], "clicks")
    return (counts.groupBy("province")
            .agg(F.sum("clicks").alias("total_clicks"),
                 F.sort_array(F.collect_list(F.struct((-F.col("clicks")).alias("k"),
                                                      F.col("ad"), F.col("clicks")))).alias("_l"))
            .select("province", "total_clicks",
                    F.transform("_l", lambda s: F.struct(s["ad"].alias("ad"),
                                                         s["clicks"].alias("clicks"))).alias("ads")))


def ad_counts_nested_by_province(spark: SparkSession, root: str) -> DataFrame:
    """Per province, the full ad list with click counts (ad moved into the value)."""
    return ad_counts_nested(click_log(spark, root))


# ---------------------------------------------------------------------------
# Parsing, ingest and quarantine


def parse_click_fields(spark: SparkSession, root: str, strict: bool = False) -> DataFrame:
    """Every log row split into its five positional fields, flagged when short."""
    return positional_fields(click_log(spark, root), strict=strict)


def ingest(log: DataFrame, out_dir: str, batch: str = "0") -> dict:
    """Validate every log row and write the click and quarantine tables.

    One pass over the input writes one Parquet table partitioned by
    ``batch`` and ``outcome``: ``outcome=accepted`` is the typed click table,
    ``outcome=rejected`` the quarantine (raw line plus reason). The same pass
    gathers the run's counters. Rerunning a batch replaces that batch's
    partitions (dynamic overwrite), so a rerun adds no duplicate rows.
    Returns the counters.
    """
    classified = classify_lines(log)
    reason = F.col("reason")
    observed, obs = observe(
        classified, f"ingest-{batch}",
        rows_read=F.count(F.lit(1)),
        accepted=F.count(F.when(reason.isNull(), 1)),
        malformed=F.count(F.when(reason == "malformed", 1)),
        bad_ts=F.count(F.when(reason == "bad_ts", 1)),
        bad_user=F.count(F.when(reason == "bad_user", 1)))
    (observed
     .select(*CLICK_COLUMNS, F.when(reason.isNotNull(), F.col("line")).alias("line"), "reason",
             F.lit(batch).alias("batch"),
             F.when(reason.isNull(), "accepted").otherwise("rejected").alias("outcome"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch", "outcome").parquet(out_dir))
    return obs.get


def ingested_clicks(spark: SparkSession, out_dir: str) -> DataFrame:
    """The click table written by ``ingest``, with the clicks recovered since."""
    return (spark.read.parquet(out_dir).where((F.col("outcome") == "accepted") | F.col("event_ts").isNotNull())
            .select(*CLICK_COLUMNS))


def ingested_quarantine(spark: SparkSession, out_dir: str) -> DataFrame:
    """The quarantine table written by ``ingest``."""
    return (spark.read.parquet(out_dir).where((F.col("outcome") == "rejected") & F.col("event_ts").isNull())
            .select("file_name", "line_no", "arrived_at", "line", "reason"))


def ingest_click_log(spark: SparkSession, root: str) -> DataFrame:
    """Ingest the log into fresh click and quarantine tables; return the clicks."""
    out = new_run_dir(spark, "ingest")
    ingest(click_log(spark, root), out)
    return ingested_clicks(spark, out)


def quarantine_click_lines(spark: SparkSession, root: str) -> DataFrame:
    """The rejected log rows, each with the first rule it fails."""
    return rejected_lines(click_log(spark, root))


def ingest_line_counters(spark: SparkSession, root: str) -> DataFrame:
    """Counters gathered while an ingest run writes its tables."""
    out = new_run_dir(spark, "ingest")
    counts = ingest(click_log(spark, root), out)
    cols = ["rows_read", "accepted", "malformed", "bad_ts", "bad_user"]
    return spark.createDataFrame([tuple(int(counts[c]) for c in cols)],
                                 ", ".join(f"{c} bigint" for c in cols))


# ---------------------------------------------------------------------------
# De-duplication


def best_copies(log: DataFrame) -> DataFrame:
    """One row per distinct accepted line text, with the line itself.

    The kept copy is the one with the earliest ``arrived_at``, then the
    smallest ``file_name`` and ``line_no``. ``min`` over a struct is a
    mergeable aggregate, so copies are reduced inside each task before the
    shuffle and a line repeated a million times costs one row per task.
    """
    classified = accepted_with_line(log)
    best = F.min(F.struct("arrived_at", "file_name", "line_no", "event_ts", "province",
                          "city", "user_id", "ad_id")).alias("c")
    return classified.groupBy("line").agg(best).select(
        *[F.col(f"c.{c}").alias(c) for c in CLICK_COLUMNS], "line")


def dedup_clicks(log: DataFrame) -> DataFrame:
    """One row per distinct accepted line text (see ``best_copies``)."""
    return best_copies(log).select(*CLICK_COLUMNS)


def dedup_click_log(spark: SparkSession, root: str) -> DataFrame:
    """Write the de-duplicated click table and return it."""
    out = new_run_dir(spark, "dedup-clicks")
    dedup_clicks(click_log(spark, root)).write.mode("errorifexists").parquet(out)
    return spark.read.parquet(out)


def heavy_users(distinct_clicks: DataFrame, threshold: float = 0.01) -> DataFrame:
    """Users with more than ``threshold`` of all distinct clicks."""
    per_user = materialize(count_by_key(distinct_clicks, ["user_id"], "clicks"), "clicks-per-user")
    total = per_user.agg(F.sum("clicks")).scalar()
    return (per_user.where(F.col("clicks") > F.lit(threshold) * total)
            .withColumn("share", F.col("clicks").cast("double") / total.cast("double")))


def heavy_click_users(spark: SparkSession, root: str) -> DataFrame:
    """Users (crawlers, say) producing more than 1% of all distinct clicks."""
    return heavy_users(dedup_clicks(click_log(spark, root)))


def retry_file_report(spark: SparkSession, root: str) -> DataFrame:
    """Per retry file (``*.retry.log``): rows re-sent, how many of them had
    already arrived through another file first, and how late the copy came.

    Per line the first arrivals in two different files suffice: one of them is
    another file than the one at hand. They are found with partial aggregates,
    and only the retry files' rows are then joined to them.
    """
    log = click_log(spark, root).select("file_name", "arrived_at", "line")
    per_file = log.groupBy("line", "file_name").agg(F.min("arrived_at").alias("at"))
    two = top_k_per_group(per_file, ["line"], [F.asc("at"), F.asc("file_name")], 2)
    first = F.max(F.when(F.col("rnk") == 1, F.struct("file_name", "at")))
    second = F.max(F.when(F.col("rnk") == 2, F.col("at")))
    arrivals = two.groupBy("line").agg(first.alias("first"), second.alias("second"))
    retries = log.where(F.col("file_name").endswith(".retry.log")).join(arrivals, "line")
    other = F.when(F.col("first.file_name") != F.col("file_name"), F.col("first.at")).otherwise(F.col("second"))
    delay_s = (F.unix_micros("arrived_at") - F.unix_micros(other)) / F.lit(1_000_000)
    earlier = other < F.col("arrived_at")
    return (retries.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(earlier, 1)).alias("already_delivered"),
                 F.max(F.when(earlier, F.floor(delay_s))).cast("bigint").alias("max_delay_s")))


def province_spelling_variants(spark: SparkSession, root: str) -> DataFrame:
    """Province names that differ only by letter case or Unicode form.

    Clicks are counted per exact spelling first (a partial aggregate), then
    the few distinct spellings are keyed by their lower-cased NFC form; keys
    with more than one spelling are reported with each spelling's clicks.
    """
    ship_package(spark)
    per_spelling = materialize(count_by_key(province_ad_pairs(click_log(spark, root)), ["province"], "clicks"), "spellings")
    keyed = per_spelling.withColumn("canonical", F.lower(nfc(F.col("province"))))
    variants = (keyed.groupBy("canonical").agg(F.count(F.lit(1)).alias("_n"))
                .where(F.col("_n") > 1).select("canonical"))
    return keyed.join(variants, "canonical").select("canonical", "province", "clicks")


# ---------------------------------------------------------------------------
# Click reports over the typed click table


def clicks_for_province(spark: SparkSession, root: str, province: str | None = None) -> DataFrame:
    """Typed clicks of one province (exact text match).

    Without ``province`` the busiest province is used.
    """
    clicks = clicks_table(spark, root)
    if province is None:
        busiest = (count_by_key(clicks, ["province"], "n")
                   .orderBy(F.desc("n"), F.asc("province")).limit(1).select("province"))
        return clicks.join(F.broadcast(busiest), "province", "left_semi").select(*CLICK_COLUMNS)
    return clicks.where(F.col("province") == F.lit(province))


def clicks_per_city(spark: SparkSession, root: str) -> DataFrame:
    """Click totals per (province, city), combined within and across tasks."""
    return count_by_key(clicks_table(spark, root, "province", "city"), ["province", "city"], "clicks")


def province_click_share(spark: SparkSession, root: str) -> DataFrame:
    """Each province's clicks and share of all accepted clicks."""
    counts = count_by_key(clicks_table(spark, root, "province"), ["province"], "clicks")
    total = F.sum("clicks").over(Window.partitionBy(F.lit(1)))  # over one row per province
    return counts.withColumn("share", F.col("clicks").cast("double") / total.cast("double"))


def daily_active_users_per_province(spark: SparkSession, root: str) -> DataFrame:
    """Distinct clicking users and clicks per UTC day and province."""
    clicks = (clicks_table(spark, root, "event_ts", "province", "user_id")
              .withColumn("day", utc_day(F.col("event_ts"))))
    return clicks.groupBy("day", "province").agg(F.count_distinct("user_id").alias("users"),
                                                 F.count(F.lit(1)).alias("clicks"))


def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    """Per event day: rows, rows arriving over two hours late, worst delay."""
    clicks = clicks_table(spark, root, "arrived_at", "event_ts")
    lag_us = F.unix_micros("arrived_at") - F.unix_micros("event_ts")
    return (clicks.withColumn("day", utc_day(F.col("event_ts")))
            .groupBy("day")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(lag_us > TWO_HOURS_US, 1)).alias("late_rows"),
                 F.max(F.floor(lag_us / F.lit(1_000_000))).cast("bigint").alias("max_lag_s")))


def file_ingest_audit(spark: SparkSession, root: str) -> DataFrame:
    """Per collector file: rows, accepted, rejected, repeats, arrival span."""
    classified = classify_lines(click_log(spark, root))
    ok = F.col("reason").isNull()
    return (classified.groupBy("file_name")
            .agg(F.count(F.lit(1)).alias("rows"),
                 F.count(F.when(ok, 1)).alias("accepted"),
                 F.count(F.when(~ok, 1)).alias("rejected"),
                 F.count_distinct("line_no").alias("_lines"),
                 F.min("arrived_at").alias("first_arrival"),
                 F.max("arrived_at").alias("last_arrival"))
            .select("file_name", "rows", "accepted", "rejected",
                    (F.col("rows") - F.col("_lines")).alias("repeated"),
                    "first_arrival", "last_arrival"))


def first_last_click_per_user(spark: SparkSession, root: str) -> DataFrame:
    """Per user: first and last click time, clicks and distinct ads."""
    return (clicks_table(spark, root, "user_id", "event_ts", "ad_id").groupBy("user_id")
            .agg(F.min("event_ts").alias("first_click"), F.max("event_ts").alias("last_click"),
                 F.count(F.lit(1)).alias("clicks"), F.count_distinct("ad_id").alias("distinct_ads")))


def daily_peak_ad_clicks_per_province(spark: SparkSession, root: str) -> DataFrame:
    """Two-level aggregate: each day's top single-ad count, summed per province."""
    clicks = clicks_table(spark, root, "province", "event_ts", "ad_id").withColumn("day", utc_day(F.col("event_ts")))
    per_ad = count_by_key(clicks, ["province", "day", "ad_id"], "c")
    peaks = per_ad.groupBy("province", "day").agg(F.max("c").alias("peak"))
    return peaks.groupBy("province").agg(F.count(F.lit(1)).alias("days"),
                                         F.sum("peak").cast("bigint").alias("peak_sum"))


def sessions(distinct_clicks: DataFrame, gap_us: int = SESSION_GAP_US,
             bucket_us: int = 3600 * 1_000_000) -> DataFrame:
    """Split each user's clicks into sessions broken by gaps over ``gap_us``.

    A crawler may hold a large share of all clicks, so sessions are not built
    with one window over each user's full history. Clicks are first
    sessionised within (user, time bucket); the partial sessions -- one row
    each, with the set of ads clicked in that bucket -- are then stitched
    across bucket edges with a second, much smaller window per user. Distinct
    ads are counted from distinct (session, ad) pairs with mergeable
    aggregates, so a long session never gathers all its ads into one array.
    """
    t = F.unix_micros("event_ts")
    c = distinct_clicks.select("user_id", "event_ts", "ad_id",
                               F.floor(t / F.lit(bucket_us)).alias("_b"))
    w = Window.partitionBy("user_id", "_b").orderBy("event_ts")
    gap = F.unix_micros("event_ts") - F.unix_micros(F.lag("event_ts").over(w))
    c = c.withColumn("_new", F.when(gap.isNull() | (gap > gap_us), 1).otherwise(0))
    c = c.withColumn("_sid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    parts = (c.groupBy("user_id", "_b", "_sid")
             .agg(F.min("event_ts").alias("s"), F.max("event_ts").alias("e"),
                  F.count(F.lit(1)).alias("n"), F.collect_set("ad_id").alias("ads")))
    return stitch_sessions(parts, gap_us)


def stitch_sessions(parts: DataFrame, gap_us: int = SESSION_GAP_US) -> DataFrame:
    """Join partial sessions of a user that lie at most ``gap_us`` apart, or overlap.

    ``parts`` has ``user_id``, start ``s``, end ``e``, number of clicks ``n`` and the distinct ``ads``.
    """
    w = Window.partitionBy("user_id").orderBy("s", "e", "n")
    gap = F.unix_micros("s") - F.unix_micros(F.max("e").over(w.rowsBetween(Window.unboundedPreceding, -1)))
    parts = parts.withColumn("_new", F.when(gap.isNull() | (gap > gap_us), 1).otherwise(0))
    parts = materialize(parts.withColumn("_gid", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0))),
                        "partial-sessions")
    summary = (parts.groupBy("user_id", "_gid")
               .agg(F.min("s").alias("session_start"), F.max("e").alias("session_end"),
                    F.sum("n").cast("bigint").alias("clicks")))
    ads = (parts.select("user_id", "_gid", F.explode("ads").alias("ad_id")).distinct()
           .groupBy("user_id", "_gid").agg(F.count(F.lit(1)).alias("distinct_ads")))
    return (summary.join(ads, ["user_id", "_gid"])
            .select("user_id", "session_start", "session_end", "clicks", "distinct_ads"))


def user_click_sessions(spark: SparkSession, root: str) -> DataFrame:
    """Sessions of each user's distinct clicks, split at gaps over 30 minutes."""
    return sessions(dedup_clicks(click_log(spark, root)))


# ---------------------------------------------------------------------------
# Reports joined to the ad catalog


def ad_label_lookup(spark: SparkSession, root: str) -> DataFrame:
    """Each accepted click with its ad's label; the catalog is broadcast after a
    size check, so the click side is joined in place without a shuffle."""
    clicks = clicks_table(spark, root, "file_name", "line_no", "ad_id")
    labels = ad_catalog(spark, root).select("ad_id", "label")
    return broadcast_lookup(clicks, labels, "ad_id").select("file_name", "line_no", "ad_id", "label")


def clicks_by_category_per_province(spark: SparkSession, root: str) -> DataFrame:
    """Clicks per (province, category); uncatalogued ads under a null category."""
    clicks = clicks_table(spark, root, "province", "ad_id")
    cats = ad_catalog(spark, root).select("ad_id", "category")
    joined = broadcast_lookup(clicks, cats, "ad_id", "left")
    return count_by_key(joined, ["province", "category"], "clicks")


def province_category_grid(spark: SparkSession, root: str) -> DataFrame:
    """Clicks for every (province, category) pair, zeros included.

    Clicks are counted per pair first. Every province then gets the array of the
    catalog's categories, taken apart into cells, and the counts are joined to those.
    """
    clicks = clicks_table(spark, root, "province", "ad_id")
    catalog = ad_catalog(spark, root).select("ad_id", "category")
    counts = materialize(count_by_key(broadcast_lookup(clicks, catalog, "ad_id", "left"),
                                      ["province", "category"], "clicks"), "category-counts")
    names = catalog.agg(F.collect_set("category")).scalar()
    cells = counts.select("province").distinct().select("province", F.explode(names).alias("category"))
    same = cells["province"].eqNullSafe(counts["province"]) & (cells["category"] == counts["category"])
    return (cells.join(counts, same, "left")
            .select(cells["province"], cells["category"], F.coalesce("clicks", F.lit(0)).alias("clicks")))


def advertiser_click_ranking(spark: SparkSession, root: str) -> DataFrame:
    """Advertisers ranked by clicks on their ads (then name), with distinct users."""
    clicks = clicks_table(spark, root, "ad_id", "user_id")
    adv = ad_catalog(spark, root).select("ad_id", "advertiser")
    per_adv = (broadcast_lookup(clicks, adv, "ad_id")
               .groupBy("advertiser")
               .agg(F.count(F.lit(1)).alias("clicks"), F.count_distinct("user_id").alias("users")))
    ranked = with_position(per_adv, [F.desc("clicks"), F.asc("advertiser")], "rnk")
    return ranked.select("advertiser", "clicks", "users", F.col("rnk").cast("int").alias("rnk"))


# ---------------------------------------------------------------------------
# Approximate and sampled reports


def approx_distinct_users_per_province(spark: SparkSession, root: str,
                                       rsd: float = 0.01) -> DataFrame:
    """HyperLogLog++ estimate of distinct users per province (one pass,
    fixed-size sketch per group; repeats do not change it)."""
    return (clicks_table(spark, root, "province", "user_id").groupBy("province")
            .agg(F.approx_count_distinct("user_id", rsd).cast("bigint").alias("users_est")))


def approx_top_ads(log: DataFrame, k: int = 3, max_items: int = 10_000) -> DataFrame:
    """Approximate top ``k`` ads per province from a frequent-items sketch.

    ``approx_top_k`` keeps at most ``max_items`` counters per province, so
    memory per province is bounded however many ads it has; counts are exact
    while a province has fewer distinct ads than that. A few more than ``k``
    candidates are kept so ties can be broken by ad (code points).
    """
    keep = k + 7
    sketch = (province_ad_pairs(log).groupBy("province")
              .agg(F.expr(f"approx_top_k(ad, {keep}, {max_items})").alias("top")))
    ordered = F.slice(F.array_sort(
        F.transform("top", lambda t: F.struct((-t["count"]).alias("neg"), t["item"].alias("ad"),
                                              t["count"].alias("clicks_est")))), 1, k)
    return (sketch.select("province", F.posexplode(ordered).alias("_pos", "t"))
            .select("province", (F.col("_pos") + 1).cast("int").alias("rnk"),
                    F.col("t.ad").alias("ad"), F.col("t.clicks_est").cast("bigint").alias("clicks_est")))


def approx_top_ads_per_province(spark: SparkSession, root: str) -> DataFrame:
    """Approximate three most-clicked ads per province with bounded memory."""
    return approx_top_ads(click_log(spark, root))


def estimate_clicks_from_sample(spark: SparkSession, root: str, seed: int = 42,
                                fraction: float = 0.01) -> DataFrame:
    """Accepted clicks per province estimated from a repeatable 1% sample.

    Each log row is kept by a hash of (seed, file, line), so the same seed
    gives the same sample however the log is split into files or tasks.
    """
    sample = sample_rows(click_log(spark, root), fraction, False, seed, ["file_name", "line_no"])
    return (count_by_key(accepted_clicks(sample), ["province"], "sampled")
            .withColumn("clicks_est", F.col("sampled") / F.lit(fraction)))


def sample_click_lines(spark: SparkSession, root: str, fraction: float = 2.0,
                       seed: int = 42) -> DataFrame:
    """Repeatable with-replacement sample: each row repeated Poisson(f) times."""
    return sample_rows(click_log(spark, root), fraction, True, seed, ["file_name", "line_no"])


# ---------------------------------------------------------------------------
# Export and layout


def export_clicks(clicks: DataFrame, out_dir: str) -> None:
    """Write typed clicks back out as space-separated log lines."""
    lines = clicks.select(render_click_line(F.col("event_ts"), F.col("province"), F.col("city"),
                                            F.col("user_id"), F.col("ad_id")).alias("line"))
    write_text_lines(lines, "line", out_dir)


def export_clicks_as_text(spark: SparkSession, root: str) -> DataFrame:
    """Export the typed clicks as text into a new folder and read them back."""
    out = new_run_dir(spark, "export-clicks")
    export_clicks(clicks_table(spark, root), out)
    # Only a line feed ends a line: fields may hold a carriage return.
    return spark.read.option("lineSep", "\n").text(out).withColumnRenamed("value", "line")


def compact_click_files(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    """Merge the log into at most ``n`` partitions without a shuffle and write
    it as at most ``n`` files; returns the merged frame."""
    merged = coalesce_partitions(raw_click_log(spark, root), n)
    merged.write.mode("errorifexists").parquet(new_run_dir(spark, "compact-clicks"))
    return merged


def rebalance_clicks(spark: SparkSession, root: str, n: int = 8) -> DataFrame:
    """Shuffle the log into exactly ``n`` evenly filled partitions."""
    return rebalance(raw_click_log(spark, root), n)


def tag_rows_with_partition(spark: SparkSession, root: str) -> DataFrame:
    """Each log row tagged with the partition it was read into."""
    return with_partition_id(raw_click_log(spark, root), "partition")
