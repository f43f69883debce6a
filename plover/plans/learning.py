"""Learning jobs: score prediction, province clustering, click forecasts and
next-category prediction.

Models are fitted with Spark aggregates (additive effects estimated by
group means with shrinkage) or Spark ML, so training data never passes
through the driver; only small model tables (one row per subject, student,
province or category) are produced.
"""

from __future__ import annotations

import datetime as dt

from pyspark.ml.clustering import KMeans
from pyspark.ml.functions import array_to_vector
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plover.operators.aggregates import count_by_key
from plover.operators.joins import broadcast_lookup
from plover.operators.ranking import with_position
from plover.plans.clicks import ad_catalog, click_log, clicks_table, utc_day
from plover.plans.profiles import current_profiles
from plover.session import materialize
from plover.sources.tables import read_table

# Test sittings start here: the last week of March 2026 (UTC).
SCORE_SPLIT = dt.datetime(2026, 3, 25, tzinfo=dt.timezone.utc)


# ---------------------------------------------------------------------------
# Exam-score prediction


def fit_score_effects(train: DataFrame, students: DataFrame, shrink: float = 3.0) -> dict:
    """Additive model: global mean + subject effect + shrunken student effect
    + shrunken (age band) effect for students without history.

    Every effect is a grouped mean of residuals, so fitting is a few
    aggregations; the shrinkage ``n / (n + shrink)`` pulls students with few
    sittings towards the mean.
    """
    mean = train.agg(F.avg("score")).first()[0]
    subj = train.groupBy("subject").agg((F.avg("score") - F.lit(mean)).alias("b_subject"))
    resid = broadcast_lookup(train, subj, "subject").withColumn(
        "res", F.col("score") - F.lit(mean) - F.col("b_subject"))
    stud = (resid.groupBy("student_id")
            .agg((F.sum("res") / (F.count(F.lit(1)) + F.lit(shrink))).alias("b_student")))
    band = (resid.join(students.select(F.col("id").alias("student_id"),
                                       (F.floor(F.col("age") / 5) * 5).alias("band")), "student_id", "left")
            .groupBy("band").agg((F.sum("res") / (F.count(F.lit(1)) + F.lit(shrink))).alias("b_band")))
    return {"mean": mean, "subject": subj, "student": stud, "band": band}


def predict_scores(rows: DataFrame, students: DataFrame, model: dict) -> DataFrame:
    people = students.select(F.col("id").alias("student_id"),
                             (F.floor(F.col("age") / 5) * 5).alias("band"))
    known = (broadcast_lookup(rows, model["subject"], "subject", "left")
             .join(model["student"], "student_id", "left").join(people, "student_id", "left"))
    scored = broadcast_lookup(known, model["band"], "band", "left")
    person = F.coalesce(F.col("b_student"), F.col("b_band"), F.lit(0.0))
    return scored.withColumn("predicted", F.lit(model["mean"]) + F.coalesce("b_subject", F.lit(0.0)) + person)


def predict_exam_score(spark: SparkSession, root: str) -> DataFrame:
    """Predict each last-week sitting's score from earlier sittings."""
    scores = read_table(spark, root, "exam_scores").where(F.col("score").isNotNull())
    students = read_table(spark, root, "students")
    split = F.lit(SCORE_SPLIT).cast("timestamp")
    train = scores.where(F.col("taken_at") < split)
    test = scores.where(F.col("taken_at") >= split)
    model = fit_score_effects(train, students)
    return (predict_scores(test, students, model)
            .select("student_id", "subject", "taken_at", "score", "predicted"))


def rmse_ratio(predictions: DataFrame, train_mean: float) -> float:
    """RMSE of ``predicted`` over that of always predicting ``train_mean``."""
    row = predictions.agg(F.sqrt(F.avg(F.pow(F.col("score") - F.col("predicted"), 2))).alias("m"),
                          F.sqrt(F.avg(F.pow(F.col("score") - F.lit(train_mean), 2))).alias("b")).first()
    return row["m"] / row["b"]


# ---------------------------------------------------------------------------
# Province clustering by ad-category mix


def category_shares(clicks: DataFrame, catalog: DataFrame) -> DataFrame:
    """Per province, the share of its catalogued clicks that each category gets.

    ``shares`` has one number per category of the catalog, by the categories'
    order, and ``top_category`` names the one with the most clicks. Categories
    are told apart exactly as written.
    """
    catalog = catalog.select("ad_id", "category").where(F.col("category").isNotNull())
    places = materialize(with_position(catalog.select("category").distinct(), [F.asc("category")], "place"), "categories")
    counts = count_by_key(broadcast_lookup(clicks.select("province", "ad_id"), catalog, "ad_id"), ["province", "category"], "n")
    per_province = (broadcast_lookup(counts, places, "category").groupBy("province")
                    .agg(F.map_from_entries(F.collect_list(F.struct("place", "n"))).alias("clicks"), F.sum("n").alias("total"),
                         F.min(F.struct(-F.col("n"), F.col("category"))).alias("top")))
    every = F.sequence(F.lit(1).cast("bigint"), F.lit(places.count()))
    shares = F.transform(every, lambda i: F.coalesce(F.try_element_at("clicks", i), F.lit(0)) / F.col("total"))
    return per_province.select("province", shares.alias("shares"), F.col("top.category").alias("top_category"))


def cluster_provinces_by_ad_mix(spark: SparkSession, root: str, k: int = 4,
                                seed: int = 7) -> DataFrame:
    """K-means clusters of provinces by their category click shares.

    Returns each province's cluster, its distance to the cluster centre and
    its top category. A log without catalogued clicks gives no rows.
    """
    shares = materialize(category_shares(clicks_table(spark, root, "province", "ad_id"), ad_catalog(spark, root)), "category-shares")
    rows = shares.withColumn("features", array_to_vector("shares"))
    n = rows.count()
    if not n:
        return spark.createDataFrame([], "province string, cluster int, distance double, top_category string")
    model = KMeans(k=min(k, n), seed=seed, featuresCol="features", predictionCol="cluster").fit(rows)
    centres = spark.createDataFrame([(i, c.tolist()) for i, c in enumerate(model.clusterCenters())], "cluster int, centre array<double>")
    squares = F.zip_with("shares", "centre", lambda a, b: (a - b) * (a - b))
    return (model.transform(rows).join(F.broadcast(centres), "cluster")
            .select("province", "cluster", F.sqrt(F.aggregate(squares, F.lit(0.0), lambda a, b: a + b)).alias("distance"), "top_category"))


# ---------------------------------------------------------------------------
# Hourly click forecast


def forecast_hourly_clicks(spark: SparkSession, root: str) -> DataFrame:
    """Next-day hourly clicks per province.

    The forecast for hour h of the day after the last event day is the
    province's mean clicks at hour h over all days on which the log has clicks,
    scaled by the ratio of the same weekday's level to the overall level (a
    seasonal-naive model with a weekday factor). Days without any click, such as
    those between a line with a wrong year and the others, don't count. Hours
    without history forecast 0.
    """
    clicks = clicks_table(spark, root).select(
        "province", utc_day(F.col("event_ts")).alias("day"),
        F.floor(F.pmod(F.unix_micros("event_ts"), F.lit(86_400_000_000)) / F.lit(3_600_000_000))
        .cast("int").alias("hour"))
    # A click cannot have happened after the last line arrived; such days are wrong clocks.
    last_arrival = click_log(spark, root).agg(F.max(utc_day(F.col("arrived_at")))).first()[0]
    clicks = clicks.where(F.col("day") <= F.lit(last_arrival))
    n_days, last_day = clicks.agg(F.count_distinct("day"), F.max("day")).first()
    if last_day is None:
        return spark.createDataFrame([], "province string, hour_start timestamp, forecast double")
    target = last_day + dt.timedelta(days=1)
    per_day_hour = clicks.groupBy("province", "day", "hour").agg(F.count(F.lit(1)).alias("n"))
    days = F.lit(float(n_days))
    hourly = per_day_hour.groupBy("province", "hour").agg((F.sum("n") / days).alias("base"))
    daily = per_day_hour.groupBy("province", "day").agg(F.sum("n").alias("n"))
    wd = target.isoweekday() % 7 + 1
    level = daily.groupBy("province").agg(
        (F.sum("n") / days).alias("all_days"),
        F.avg(F.when(F.dayofweek("day") == wd, F.col("n"))).alias("same_weekday"))
    factor = F.coalesce(F.col("same_weekday") / F.col("all_days"), F.lit(1.0))
    grid = level.select("province", factor.alias("factor"),
                        F.explode(F.sequence(F.lit(0), F.lit(23))).alias("hour"))
    start = F.lit(dt.datetime.combine(target, dt.time(0), tzinfo=dt.timezone.utc)).cast("timestamp")
    return (grid.join(hourly, ["province", "hour"], "left")
            .select("province",
                    (start + F.make_interval(hours=F.col("hour"))).alias("hour_start"),
                    (F.coalesce(F.col("base"), F.lit(0.0)) * F.col("factor")).alias("forecast")))


# ---------------------------------------------------------------------------
# Next ad category per user


def likely_categories(clicks: DataFrame, catalog: DataFrame, profiles: DataFrame, prior: float = 2.0) -> DataFrame:
    """The category that each clicking user is most likely to click next.

    A user's category counts are blended with the mix of a peer group (``prior``
    pseudo-clicks): users of the same age band and sex or, for users without a
    profile or whose peers have no catalogued click, all users. So users with few
    clicks, or with clicks on uncatalogued ads only, lean on their peers.
    """
    catalog = catalog.select("ad_id", "category").where(F.col("category").isNotNull())
    per_user = materialize(count_by_key(broadcast_lookup(clicks.select("user_id", "ad_id"), catalog, "ad_id", "left"),
                                        ["user_id", "category"], "n"), "user-categories")
    band = F.coalesce((F.floor(F.col("age") / 10) * 10).cast("string"), F.lit("?"))
    group = F.concat_ws(" ", band, F.coalesce(F.upper(F.trim("sex")), F.lit("?")))
    everyone = F.lit("all")
    users = per_user.select("user_id").distinct().join(profiles.select("user_id", group.alias("peers")), "user_id", "left")
    counts = per_user.where("category is not null").join(users, "user_id").select("peers", "category", "n")
    mix = (counts.where("peers is not null").unionByName(counts.withColumn("peers", everyone))
           .groupBy("peers", "category").agg(F.sum("n").alias("n")))
    share = F.col("n") / F.sum("n").over(Window.partitionBy("peers"))  # over a row per category
    mix = materialize(mix.select("peers", "category", share.alias("share")), "peer-categories")

    known = broadcast_lookup(users, mix.select("peers", F.lit(True).alias("known")).distinct(), "peers", "left")
    own = per_user.where("category is not null").select("user_id", "category", "n")
    total = own.groupBy("user_id").agg(F.sum("n").alias("total"))
    chance = ((F.coalesce("n", F.lit(0)) + F.lit(prior) * F.col("share")) / (F.coalesce("total", F.lit(0)) + F.lit(prior)))
    return (broadcast_lookup(known.withColumn("peers", F.when(F.col("known"), F.col("peers")).otherwise(everyone)), mix, "peers")
            .join(own, ["user_id", "category"], "left").join(total, "user_id", "left")
            .groupBy("user_id").agg(F.max(F.struct(chance.alias("chance"), "category")).alias("best"))
            .select("user_id", "best.category", F.col("best.chance").alias("probability")))


def predict_user_ad_category(spark: SparkSession, root: str) -> DataFrame:
    """The most likely next ad category of every clicking user, and its probability."""
    return likely_categories(clicks_table(spark, root, "user_id", "ad_id"), ad_catalog(spark, root), current_profiles(spark, root))
