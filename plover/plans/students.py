"""Student-register jobs: the register ``students (id, name, age, sex,
enrolled_at)``, pending ``student_inserts`` and the ad catalog's key order.

Covers id bookkeeping (gaps, free ids, pairing inserts with free ids),
idempotent merges, per-key grouping, key placement across partitions and the
positional/record views of a table.
"""

from __future__ import annotations


from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.operators.aggregates import group_by_expr
from plover.operators.joins import cogroup
from plover.operators.layout import (glom, partition_by_key,
                                     partition_profile, with_partition_id)
from plover.operators.ranking import cumulative_sum, with_position
from plover.operators.sets import union_all
from plover.operators.tables import name_columns, select_by_position
from plover.session import materialize, new_run_dir
from plover.sinks.callback import FolderStore, write_partitions
from plover.sources.tables import read_table

STUDENT_COLUMNS = ["id", "name", "age", "sex", "enrolled_at"]
PERSON = ["name", "age", "sex"]
# Ids of a wide gap that one row stands for until they are listed.
IDS_PER_BLOCK = 10_000
# Blocks of free ids that one task lists.
BLOCKS_PER_SLICE = 1_000


def students(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "students")


def student_inserts(spark: SparkSession, root: str) -> DataFrame:
    return read_table(spark, root, "student_inserts")


def _utc_day(ts):
    return F.date_from_unix_date(F.floor(F.unix_micros(ts) / F.lit(86_400_000_000)).cast("int"))


def _id_bounds(ids: DataFrame) -> tuple[int | None, int | None]:
    row = ids.agg(F.min("id").alias("lo"), F.max("id").alias("hi")).first()
    return row["lo"], row["hi"]


# ---------------------------------------------------------------------------
# Names, records and positions


def all_student_names(spark: SparkSession, root: str) -> DataFrame:
    """Names of registered and pending students, duplicates and nulls kept."""
    reg = students(spark, root).select("name", F.lit("students").alias("source"))
    pend = student_inserts(spark, root).select("name", F.lit("inserts").alias("source"))
    return union_all(reg, pend)


def student_name_tags(spark: SparkSession, root: str) -> DataFrame:
    """Keep the key, change the value: each name followed by three bars."""
    return students(spark, root).select("id", F.concat("name", F.lit("|||")).alias("tagged"))


def student_names_by_position(spark: SparkSession, root: str, position: int = 1) -> DataFrame:
    """The field at a 0-based position of each student record (1 is the name)."""
    return select_by_position(students(spark, root).select(*STUDENT_COLUMNS), position)


def students_to_named_columns(spark: SparkSession, root: str,
                              names: tuple[str, ...] = ("student_id", "student_name", "student_age",
                                                        "student_sex", "enrolled")) -> DataFrame:
    """Name the positional fields of each student tuple."""
    return name_columns(students(spark, root).select(*STUDENT_COLUMNS), list(names))


def students_ordered_by_age(spark: SparkSession, root: str) -> DataFrame:
    """Students in age order (nulls last, then id), numbered from 1."""
    ranked = with_position(students(spark, root).select("id", "age"),
                           [F.asc_nulls_last("age"), F.asc("id")], "pos")
    return ranked.select("pos", "id", "age")


def ads_by_id_desc(spark: SparkSession, root: str) -> DataFrame:
    """The ad catalog sorted on its key descending (as text), numbered from 1."""
    ranked = with_position(read_table(spark, root, "ad_catalog").select("ad_id", "advertiser"),
                           [F.desc("ad_id")], "pos")
    return ranked.select("pos", "ad_id", "advertiser")


# ---------------------------------------------------------------------------
# Grouping


def cogroup_students_inserts_by_name(spark: SparkSession, root: str) -> DataFrame:
    """Per name (exact text, null its own group): existing ids and pending requests."""
    reg = students(spark, root).select("name", "id")
    pend = student_inserts(spark, root).select("name", "batch_id", "seq")
    grouped = cogroup(reg, pend, ["name"], ["id"], ["batch_id", "seq"], "student_ids", "pending")
    return grouped.select("name", F.transform("student_ids", lambda s: s["id"]).alias("student_ids"),
                          "pending")


def student_ids_by_enrolment_day(spark: SparkSession, root: str) -> DataFrame:
    """Student ids collected under the UTC day of enrolment."""
    grouped = group_by_expr(students(spark, root), _utc_day(F.col("enrolled_at")), "day", "id", "ids")
    return grouped.select("day", F.size("ids").cast("bigint").alias("n"), "ids")


# ---------------------------------------------------------------------------
# Id bookkeeping


def id_gaps(ids: DataFrame) -> DataFrame:
    """Runs of unused ids between consecutive existing ids.

    Consecutive ids are found by numbering the ids in order (no single-task
    window) and joining each id to the next number.
    """
    numbered = with_position(ids.select("id"), [F.asc("id")], "pos")
    nxt = numbered.select((F.col("pos") - 1).alias("pos"), F.col("id").alias("next_id"))
    pairs = numbered.join(nxt, "pos")
    return (pairs.where(F.col("next_id") - F.col("id") > 1)
            .select((F.col("id") + 1).alias("gap_start"), (F.col("next_id") - 1).alias("gap_end"),
                    (F.col("next_id") - F.col("id") - 1).alias("gap_size")))


def student_id_gaps(spark: SparkSession, root: str) -> DataFrame:
    """Runs of unused ids between existing student ids."""
    return id_gaps(students(spark, root))


def free_ids(spark: SparkSession, ids: DataFrame, lo: int, hi: int, slices: int) -> DataFrame:
    """Every id in [lo, hi] not in ``ids``; the range is generated in ``slices`` or more.

    The range is shuffled as blocks of ids, and each block is listed, without the
    ids in use, only where it ends up: the shuffle grows with ``ids``, not with the range.
    """
    parts = max(slices, (hi - lo) // (IDS_PER_BLOCK * BLOCKS_PER_SLICE) + 1)
    id_, start = F.col("id"), F.col("start")
    used = (ids.where(id_.between(lo, hi)).groupBy((id_ - (id_ - lo) % IDS_PER_BLOCK).alias("start"))
            .agg(F.collect_set("id").alias("used")))
    blocks = spark.range(lo, hi + 1, IDS_PER_BLOCK, slices).withColumnRenamed("id", "start")
    # A fixed number of parts, as rows this small would else be put into one task.
    found = blocks.join(used, "start", "left").repartition(parts, "start")
    listed = F.sequence(start, start + F.least(F.lit(hi) - start, F.lit(IDS_PER_BLOCK - 1)))
    free = F.when(F.col("used").isNull(), listed).otherwise(F.array_except(listed, "used"))
    return found.select(F.explode(free).alias("id"))


def free_ids_in_range(spark: SparkSession, root: str, lo: int | None = None,
                      hi: int | None = None, slices: int = 4) -> DataFrame:
    """Unused ids in an inclusive range; by default the register's whole id span."""
    reg = students(spark, root)
    if lo is None or hi is None:
        min_id, max_id = _id_bounds(reg)
        lo = min_id if lo is None else lo
        hi = max_id if hi is None else hi
    if lo is None or hi is None or lo > hi:
        return spark.createDataFrame([], "id bigint")
    return free_ids(spark, reg, int(lo), int(hi), slices)


def first_free_ids(spark: SparkSession, ids: DataFrame, count: int) -> DataFrame:
    """The first ``count`` free ids above the smallest id, numbered 1..count.

    Gaps are numbered by a running total of their sizes; each gap expands
    only as far as the ids still needed, and ids past the largest existing id
    follow. At most ``count`` rows are produced, however wide a gap is.
    """
    min_id, max_id = _id_bounds(ids)
    if count <= 0 or min_id is None:
        return spark.createDataFrame([], "ordinal bigint, new_id bigint")
    gaps = cumulative_sum(id_gaps(ids), [F.asc("gap_start")], "gap_size", "before", inclusive=False)
    need = F.least(F.col("gap_size"), F.lit(count) - F.col("before"))
    # A wide gap is cut into blocks, which tasks share.
    blocks = (gaps.where(F.col("before") < count)
              .select("gap_start", "before", need.alias("need"),
                      F.explode(F.sequence(F.lit(0).cast("bigint"), need - 1, F.lit(IDS_PER_BLOCK).cast("bigint"))).alias("first"))
              .repartition("gap_start", "first"))
    last = F.least(F.col("need"), F.col("first") + IDS_PER_BLOCK) - 1
    inside = (blocks.select("gap_start", "before", F.explode(F.sequence("first", last)).alias("k"))
              .select((F.col("before") + F.col("k") + 1).alias("ordinal"),
                      (F.col("gap_start") + F.col("k")).alias("new_id")))
    in_gaps = gaps.agg(F.coalesce(F.sum("gap_size"), F.lit(0))).first()[0]
    if in_gaps >= count:
        return inside
    tail = spark.range(in_gaps + 1, count + 1).select(
        F.col("id").alias("ordinal"), (F.lit(max_id) + F.col("id") - F.lit(in_gaps)).alias("new_id"))
    return inside.unionByName(tail)


def pair_inserts_with_free_ids(spark: SparkSession, root: str) -> DataFrame:
    """Give the i-th pending row (by batch, seq) the i-th free id."""
    reg = students(spark, root)
    pend = student_inserts(spark, root)
    n = pend.count()
    numbered = with_position(pend, [F.asc("batch_id"), F.asc("seq")], "ordinal")
    ids = first_free_ids(spark, reg, n)
    return (numbered.join(ids, "ordinal")
            .select("new_id", "batch_id", "seq", "name", "age", "sex"))


def rows_to_merge(existing: DataFrame, pending: DataFrame) -> DataFrame:
    """Pending rows whose (name, age, sex) is in neither the register nor an
    earlier pending row: one per distinct person, from the smallest (batch, seq).

    Equality is exact text with null equal to null. ``min`` over a struct
    reduces repeated requests inside each task before the shuffle.
    """
    first = (pending.groupBy(*PERSON)
             .agg(F.min(F.struct("batch_id", "seq")).alias("_first"))
             .select("_first.batch_id", "_first.seq", *PERSON))
    cond = None
    for c in PERSON:
        part = first[c].eqNullSafe(existing[c])
        cond = part if cond is None else cond & part
    return first.join(existing.select(*PERSON), cond, "left_anti")


def merge_student_inserts_idempotent(spark: SparkSession, root: str) -> DataFrame:
    """Merge the pending rows into a copy of the register; the requests that were inserted."""
    register = new_run_dir(spark, "register")
    students(spark, root).write.mode("errorifexists").parquet(register)
    return merge_into_register(spark, register, student_inserts(spark, root))


def merge_into_register(spark: SparkSession, register_path: str, pending: DataFrame) -> DataFrame:
    """Merge pending rows into a Parquet student register, once per person.

    New rows get ids above the largest existing id and a null enrolment
    time. Rerunning with the same requests inserts nothing. Returns the
    requests that were inserted.
    """
    existing = spark.read.parquet(register_path)
    to_add = rows_to_merge(existing, pending)
    max_id = existing.agg(F.coalesce(F.max("id"), F.lit(0))).first()[0]
    numbered = with_position(to_add, [F.asc("batch_id"), F.asc("seq")], "_pos")
    # Fix the new rows and their ids before appending to the table they were computed from.
    inserted = materialize(numbered, "register-inserts")
    (inserted.select((F.lit(max_id) + F.col("_pos")).alias("id"), "name", "age", "sex",
                     F.lit(None).cast("timestamp").alias("enrolled_at"))
     .write.mode("append").parquet(register_path))
    return inserted.select("batch_id", "seq", *PERSON)


# ---------------------------------------------------------------------------
# Key placement


def place_by_id_mod(df: DataFrame, n: int) -> DataFrame:
    return partition_by_key(df, "id", n)


def place_students_by_id_mod(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    """Each student placed in partition ``id mod n`` and tagged with it."""
    placed = place_by_id_mod(students(spark, root), n)
    return with_partition_id(placed, "partition").select("id", "partition")


def student_ids_per_partition(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    """Ascending ids of each partition 0..n-1 after placing by ``id mod n``."""
    return glom(place_by_id_mod(students(spark, root), n), "id", n, "ids", "partition")


def rows_per_partition_report(spark: SparkSession, root: str, n: int = 4) -> DataFrame:
    """Rows per partition 0..n-1 after placing by ``id mod n`` (empties as 0)."""
    return partition_profile(place_by_id_mod(students(spark, root), n), n, "rows", "partition")


def export_students(spark: SparkSession, students_df: DataFrame, folder: str) -> DataFrame:
    """Hand each partition of the register to a per-partition store writer and
    return what the store holds afterwards."""
    store = FolderStore(folder)
    write_partitions(students_df.select(*STUDENT_COLUMNS), store.open, store.commit)
    return (spark.read.schema("id bigint, name string, age int, sex string, enrolled_at timestamp")
            .option("timestampFormat", "yyyy-MM-dd'T'HH:mm:ss[.SSSSSS]XXX")
            .json(store.files()))


def export_students_via_callback(spark: SparkSession, root: str) -> DataFrame:
    """Export the register through a per-partition callback into a file store."""
    return export_students(spark, students(spark, root), new_run_dir(spark, "student-store"))
