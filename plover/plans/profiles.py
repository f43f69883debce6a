"""User-profile jobs over ``profile_lines (line_id, received_at, body)``.

A delivery body holds one or more JSON profile objects. Jobs here validate
deliveries, load them into typed profile records (quarantining the rest),
keep the current profile per user (latest ``updated_at`` wins, whatever the
delivery order), keep the full version history, and report on profiles and
their users' clicks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from plover.functions.clicklog import accepted_clicks
from plover.functions.profiles import (ISO_INSTANT, instant_field, integer_field, json_objects,
                                       json_type, lenient_age, string_array_field, string_field)
from plover.operators.aggregates import exact_mean
from plover.operators.sets import intersection, subtract
from plover.operators.tables import conform, global_view, sql_over_view
from plover.session import materialize, new_run_dir, ship_package
from plover.sinks.versions import hash_part, merge_parts
from plover.sources.tables import TABLE_SCHEMAS, read_table

PROFILE_COLUMNS = ["user_id", "name", "age", "sex", "province", "updated_at", "tags",
                   "line_id", "record_no"]

PROFILE_RECORD = ("line_id bigint, record_no int, user_id bigint, name string, age int, sex string, "
                  "province string, updated_at timestamp")

# Sex spellings that normalise to F and to M (after trimming white space).
FEMALE_SPELLINGS = ["F", "f", "女"]
MALE_SPELLINGS = ["M", "m", "男"]


def profile_lines(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "profile_lines")


# ---------------------------------------------------------------------------
# Validation and loading


def with_objects(deliveries: DataFrame) -> DataFrame:
    """Add ``objects`` (top-level object texts, null when the body is invalid)."""
    ship_package(deliveries.sparkSession)
    return deliveries.withColumn("objects", json_objects(F.col("body")))


def validate(deliveries: DataFrame) -> DataFrame:
    """Each delivery flagged valid or invalid, with its object count and raw body."""
    checked = with_objects(deliveries)
    valid = F.col("objects").isNotNull()
    return checked.select("line_id", valid.alias("is_valid"),
                          F.when(valid, F.size("objects")).otherwise(0).cast("int").alias("n_objects"),
                          "body")


def profile_objects(deliveries: DataFrame) -> DataFrame:
    """One row per top-level object of every valid delivery, numbered from 1,
    with the object parsed to a VARIANT ``v``."""
    return (with_objects(deliveries).where(F.col("objects").isNotNull())
            .select("line_id", "received_at",
                    F.posexplode("objects").alias("_pos", "_text"))
            .select("line_id", "received_at", (F.col("_pos") + 1).cast("int").alias("record_no"),
                    F.try_parse_json("_text").alias("v")))


def bind_records(objects: DataFrame, keep: tuple[str, ...] = ()) -> DataFrame:
    """Bind each object to the profile record by field name (load rules).

    ``user_id`` must be an unquoted JSON integer and ``updated_at`` a
    ``YYYY-MM-DDTHH:MM:SS`` string with ``Z`` or an offset; ``age`` accepts an
    integer, a zero-fraction number or a digit string within 0..150; the
    text fields must be JSON strings. ``reason`` says why a record is
    rejected, null when kept. Columns named in ``keep`` are passed through.
    """
    v = F.col("v")
    bound = objects.select(
        "line_id", "record_no", "received_at", *keep,
        integer_field(v, "user_id").alias("user_id"),
        string_field(v, "name").alias("name"),
        lenient_age(v).alias("age"),
        string_field(v, "sex").alias("sex"),
        string_field(v, "province").alias("province"),
        instant_field(v, "updated_at").alias("updated_at"),
        string_array_field(v, "tags").alias("tags"))
    reason = (F.when(F.col("user_id").isNull(), F.lit("bad_user_id"))
               .when(F.col("updated_at").isNull(), F.lit("bad_updated_at")))
    return bound.withColumn("reason", reason)


RECORD_COLUMNS = ["line_id", "record_no", "received_at", "user_id", "name", "age", "sex",
                  "province", "updated_at", "tags"]


def kept_records(deliveries: DataFrame) -> DataFrame:
    """Typed profile records of all valid deliveries, rejected records left out."""
    return (bind_records(profile_objects(deliveries)).where(F.col("reason").isNull())
            .select(*RECORD_COLUMNS))


def load(deliveries: DataFrame, out_dir: str, batch: str = "0") -> None:
    """Write the profile-record table and the quarantine in one pass.

    The output is partitioned by ``batch`` and ``outcome``:
    ``outcome=kept`` holds typed records, ``outcome=quarantined`` holds
    invalid deliveries (reason ``invalid_json``, raw body kept) and rejected
    records (raw object text kept). Reruns replace the batch's partitions.
    """
    # One pass: an invalid body keeps one row (no objects), a valid body one
    # row per object, so the JSON split runs once per delivery.
    rows = (with_objects(deliveries)
            .select("line_id", "received_at", "body", F.col("objects").isNull().alias("_invalid"),
                    F.posexplode_outer("objects").alias("_pos", "_text"))
            .select("line_id", "received_at", "_invalid",
                    F.when(~F.col("_invalid"), (F.col("_pos") + 1).cast("int")).alias("record_no"),
                    F.coalesce(F.col("_text"), F.col("body")).alias("raw"),
                    F.try_parse_json(F.col("_text")).alias("v")))
    bound = bind_records(rows, keep=("raw", "_invalid"))
    typed_cols = ["user_id", "name", "age", "sex", "province", "updated_at", "tags"]
    reason = F.when(F.col("_invalid"), F.lit("invalid_json")).otherwise(F.col("reason"))
    records = bound.select("line_id", "record_no", "received_at", *typed_cols, reason.alias("reason"),
                           F.when(reason.isNotNull(), F.col("raw")).alias("raw"))
    (records
     .withColumn("batch", F.lit(batch))
     .withColumn("outcome", F.when(F.col("reason").isNull(), "kept").otherwise("quarantined"))
     .write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch", "outcome").parquet(out_dir))


def validate_profile_json(spark: SparkSession, root: str) -> DataFrame:
    """Every delivery flagged valid or invalid JSON, none dropped."""
    return validate(profile_lines(spark, root))


def load_user_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Load deliveries into a fresh profile-record table and return the kept records."""
    out = new_run_dir(spark, "profiles")
    load(profile_lines(spark, root), out)
    return (spark.read.parquet(out).where(F.col("outcome") == "kept")
            .select(*RECORD_COLUMNS))


def conform_objects(objects: DataFrame) -> DataFrame:
    """Bind every object to the fixed record type by field name, strictly.

    A value of the wrong JSON type is null: quoted numbers, numbers with a
    fraction for integer fields, integers outside the field's range, and
    ``updated_at`` unless it is an ISO-8601 instant with Z or an offset.
    """
    v = F.col("v")
    return objects.select(
        "line_id", "record_no",
        integer_field(v, "user_id", "bigint").alias("user_id"),
        string_field(v, "name").alias("name"),
        integer_field(v, "age", "int").alias("age"),
        string_field(v, "sex").alias("sex"),
        string_field(v, "province").alias("province"),
        instant_field(v, "updated_at", ISO_INSTANT).alias("updated_at"))


def conform_profiles(spark: SparkSession, root: str) -> DataFrame:
    """Every object of every valid delivery bound to the profile record type.

    Names and types are checked against those of a delivery and of
    ``PROFILE_RECORD`` before any row is read.
    """
    deliveries = conform(profile_lines(spark, root), TABLE_SCHEMAS["profile_lines"])
    return conform(conform_objects(profile_objects(deliveries)), PROFILE_RECORD)


# ---------------------------------------------------------------------------
# Current profiles and history


def latest_per_user(records: DataFrame) -> DataFrame:
    """The current profile per user: latest ``updated_at``, then the largest
    ``line_id`` and ``record_no``.

    ``max`` over a struct led by the ordering fields is a mergeable
    aggregate, so a user with millions of versions is reduced inside each
    task before the shuffle. The result does not depend on delivery order,
    and merging the same records again changes nothing.
    """
    rest = [c for c in PROFILE_COLUMNS if c not in ("updated_at", "line_id", "record_no", "user_id")]
    best = F.max(F.struct("updated_at", "line_id", "record_no", *rest)).alias("b")
    return (records.groupBy("user_id").agg(best)
            .select("user_id", *[F.col(f"b.{c}").alias(c) for c in PROFILE_COLUMNS if c != "user_id"])
            .select(*PROFILE_COLUMNS))


def merge_profiles(current: DataFrame, records: DataFrame) -> DataFrame:
    """Merge new records into a current-profile table (same columns)."""
    return latest_per_user(current.select(*PROFILE_COLUMNS).unionByName(records.select(*PROFILE_COLUMNS)))


def current_profiles(spark: SparkSession, root: str) -> DataFrame:
    return latest_per_user(kept_records(profile_lines(spark, root)))


def upsert_user_profiles(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge all deliveries into the current-profile table in folder ``table`` and return it.

    By default the table is a new one in the shared scratch space. Merging the
    same deliveries again changes nothing.
    """
    # Reduced first, so that a user's many versions are stored as one change.
    changes = latest_per_user(kept_records(profile_lines(spark, root)))
    return merge_parts(spark, table or new_run_dir(spark, "current-profiles"), changes.schema,
                       hash_part("user_id"), changes, merge_profiles)


def history(records: DataFrame) -> DataFrame:
    """Profile versions with validity intervals.

    One version per (user, updated_at): the record with the largest line_id
    and record_no. A version ends where the user's next one begins; the last
    stays open (``valid_to`` null).
    """
    versions = (records.groupBy("user_id", "updated_at")
                .agg(F.max(F.struct("line_id", "record_no", "name", "age", "sex", "province"))
                     .alias("b"))
                .select("user_id", F.col("updated_at").alias("valid_from"), "b.*"))
    valid_to = F.lead("valid_from").over(Window.partitionBy("user_id").orderBy("valid_from"))
    return (versions.withColumn("valid_to", valid_to)
            .select("user_id", "valid_from", "valid_to", F.col("valid_to").isNull().alias("is_current"),
                    "name", "age", "sex", "province", "line_id"))


def merge_into_history(current_history: DataFrame, records: DataFrame) -> DataFrame:
    """Merge new profile records into an existing history table.

    Only the users that appear in ``records`` are touched: their versions
    (old and new, one per ``updated_at``, the larger ``line_id`` winning) are
    re-linked, which closes the previous current version when a newer one
    arrives and leaves every other user's rows as they were. Merging the same
    records again gives the same table.
    """
    touched = records.select("user_id").distinct()
    old = current_history.join(touched, "user_id", "left_semi").select(
        "user_id", F.col("valid_from").alias("updated_at"), "line_id",
        F.lit(0).alias("record_no"), "name", "age", "sex", "province")
    new = records.select("user_id", "updated_at", "line_id", "record_no", "name", "age", "sex",
                         "province")
    relinked = history(old.unionByName(new))
    kept = current_history.join(touched, "user_id", "left_anti")
    return kept.unionByName(relinked.select(*kept.columns))


def profile_history_intervals(spark: SparkSession, root: str, table: str | None = None) -> DataFrame:
    """Merge all deliveries into the profile-history table in folder ``table`` and return it.

    By default the table is a new one in the shared scratch space.
    """
    records = kept_records(profile_lines(spark, root))
    return merge_parts(spark, table or new_run_dir(spark, "profile-history"), history(records).schema,
                       hash_part("user_id"), records, merge_into_history)


def explode_profile_tags(spark: SparkSession, root: str) -> DataFrame:
    """One row per tag of each user's current profile, with its 1-based position."""
    return (current_profiles(spark, root)
            .select("user_id", F.posexplode("tags").alias("_pos", "tag"))
            .select("user_id", (F.col("_pos") + 1).cast("int").alias("pos"), "tag"))


def exact_mean_age(spark: SparkSession, root: str) -> DataFrame:
    """Exact mean age over current profiles (decimal sum and count)."""
    return exact_mean(current_profiles(spark, root), "age", "n_ages", "age_sum", "mean_age")


ADULT_PROFILES_SQL = "SELECT user_id, name, age FROM current_profiles WHERE age >= :min_age"


def sql_adult_profiles(spark: SparkSession, root: str, min_age: int = 18) -> DataFrame:
    """Users aged ``min_age`` or more, answered through SQL over a session view."""
    return sql_over_view(spark, current_profiles(spark, root), "current_profiles",
                         ADULT_PROFILES_SQL, {"min_age": min_age})


def global_view_profiles_per_province(spark: SparkSession, root: str) -> DataFrame:
    """Profiles per province, read through an application-wide view from a
    second session of the same application."""
    name = global_view(current_profiles(spark, root), "current_profiles")
    other = spark.newSession()
    return other.sql(f"SELECT province, count(*) AS profiles FROM {name} GROUP BY province")


# ---------------------------------------------------------------------------
# Profiles joined with clicks


def _click_users(spark: SparkSession, root: str) -> DataFrame:
    return accepted_clicks(read_table(spark, root, "agent_log")).select("user_id")


def _profile_users(spark: SparkSession, root: str) -> DataFrame:
    return kept_records(profile_lines(spark, root)).select("user_id")


def users_without_profile(spark: SparkSession, root: str) -> DataFrame:
    """Click rows whose user has no profile record, repeats kept."""
    return subtract(_click_users(spark, root), _profile_users(spark, root))


def users_with_clicks_and_profile(spark: SparkSession, root: str) -> DataFrame:
    """Distinct users that both clicked and have a profile record."""
    return intersection(_click_users(spark, root), _profile_users(spark, root))


def sex_norm(sex):
    trimmed = F.regexp_replace(sex, r"(?U)^\s+|\s+\z", "")
    return (F.when(trimmed.isin(*FEMALE_SPELLINGS), F.lit("F"))
             .when(trimmed.isin(*MALE_SPELLINGS), F.lit("M")))


def clicks_by_age_band_and_sex(spark: SparkSession, root: str) -> DataFrame:
    """Clicks and users by ten-year age band and normalised sex.

    Clicks are first reduced to one row per user (partial counts before the
    shuffle), so a crawler's millions of clicks join as one row.
    """
    per_user = _click_users(spark, root).groupBy("user_id").agg(F.count(F.lit(1)).alias("n"))
    prof = current_profiles(spark, root).select(
        "user_id", (F.floor(F.col("age") / 10) * 10).cast("int").alias("age_band"),
        sex_norm(F.col("sex")).alias("sex_norm"))
    return (per_user.join(prof, "user_id")
            .groupBy("age_band", "sex_norm")
            .agg(F.sum("n").cast("bigint").alias("clicks"), F.count(F.lit(1)).alias("users")))


def json_field_types(spark: SparkSession, root: str) -> DataFrame:
    """Per field, how often each JSON type occurs (a data-quality view)."""
    v = F.col("v")
    objs = profile_objects(profile_lines(spark, root))
    fields = ["user_id", "name", "age", "sex", "province", "updated_at", "tags"]
    cells = F.array(*[F.struct(F.lit(f).alias("field"), json_type(v, f).alias("type")) for f in fields])
    return (objs.select(F.explode(cells).alias("c")).select("c.*")
            .groupBy("field", "type").count())
