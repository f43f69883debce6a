"""Tables that are merged into, and stores written partition by partition."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plover.plans import ad_stats, clicks, clicks_sql, students, students_sql
from plover.session import new_run_dir
from plover.sinks.callback import FolderStore, write_partitions
from plover.sinks.versions import hash_part, merge_parts, read_parts
from tests.compare import assert_same_rows

SCHEMA = T.StructType().add("id", "long").add("value", "string")


def newest(current, changes):
    return current.join(changes, "id", "left_anti").unionByName(changes)


def _rows(df):
    return sorted(map(tuple, df.collect()))


def test_only_touched_parts_are_rewritten(spark):
    path, part = new_run_dir(spark, "parts"), F.col("id") % 5

    def merge(rows):
        return merge_parts(spark, path, SCHEMA, part, spark.createDataFrame(rows, SCHEMA), newest)

    assert _rows(merge([(i, "old") for i in range(20)])) == [(i, "old") for i in range(20)]
    merged = merge([(2, "new"), (22, "new")])
    assert _rows(merged) == sorted([(i, "old") for i in range(20) if i != 2] + [(2, "new"), (22, "new")])
    versions = {f.split("version=")[1].split("/")[0]: set() for f in merged.inputFiles()}
    for file in merged.inputFiles():
        versions[file.split("version=")[1].split("/")[0]].add(file.split("part=")[1].split("/")[0])
    assert sorted(versions.values(), key=len) == [{"2"}, {"0", "1", "3", "4"}]
    assert _rows(merge([])) == _rows(merged)


def test_a_half_written_version_is_not_read(spark):
    path = new_run_dir(spark, "parts")
    rows = spark.createDataFrame([(i, "good") for i in range(50)], SCHEMA)
    merge_parts(spark, path, SCHEMA, hash_part("id"), rows, newest)
    # What a merge leaves that dies before its commit.
    (rows.withColumn("value", F.lit("half")).withColumn("part", hash_part("id")).limit(9)
     .write.partitionBy("part").parquet(f"{path}/data/version={2**62}"))
    assert _rows(read_parts(spark, path, SCHEMA)) == _rows(rows)
    assert _rows(merge_parts(spark, path, SCHEMA, hash_part("id"), rows.limit(1), newest)) == _rows(rows)


@pytest.mark.parametrize("batches", [2, 5])
def test_daily_ad_stats_over_batches(spark, sf0001, odd_dir, batches):
    for root in (sf0001, odd_dir):
        assert_same_rows(ad_stats.merge_daily_ad_stats(spark, root, batches=batches), clicks_sql.DAILY_AD_STATS, root)


def test_a_batch_again_changes_nothing_but_completes_a_stopped_run(spark, sf0001):
    table = new_run_dir(spark, "ad-stats")
    once = _rows(ad_stats.merge_daily_ad_stats(spark, sf0001, table))
    log = clicks.click_log(spark, sf0001)
    assert _rows(ad_stats.merge_clicks(spark, table, log.where("line_no % 3 = 0"))) == once
    # Clicks are stored, but the run stopped before the statistics were.
    stopped = new_run_dir(spark, "ad-stats")
    ad_stats.daily_clicks(log).write.partitionBy("day").parquet(f"{stopped}/clicks")
    assert _rows(ad_stats.merge_clicks(spark, stopped, log)) == once


def test_export_holds_every_row_once(spark, sf0001, odd_dir):
    for root in (sf0001, odd_dir):
        assert_same_rows(students.export_students_via_callback(spark, root), students_sql.PLACE_ALL_IN_ONE_PARTITION, root)


def test_failed_and_repeated_attempts_leave_no_rows(spark):
    folder = new_run_dir(spark, "store")
    store, rows = FolderStore(folder), spark.range(100, numPartitions=4)
    lost = store.open(1)  # an attempt on a machine that went away
    lost.write(spark.range(3).first())
    lost.close()

    class Failing:
        def __init__(self, pid):
            self.own, self.pid = store.open(pid), pid

        def write(self, row):
            if row.id == 60:
                raise RuntimeError("disk full")
            self.own.write(row)

        def close(self):
            return self.own.close()

        def abort(self):
            self.own.abort()

    with pytest.raises(Exception, match="disk full"):
        write_partitions(rows, Failing, store.commit)
    assert store.files() == []
    write_partitions(rows, store.open, store.commit)
    assert len(store.files()) == 4
    assert sorted(r.id for r in spark.read.json(store.files()).collect()) == list(range(100))
