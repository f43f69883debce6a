"""Learned and estimated reports on small made-up clicks, odd ones included."""

from __future__ import annotations

import datetime as dt

import pytest
from pyspark.sql import functions as F

from plover.plans import clicks, learning, profiles, students
from plover.session import new_run_dir

CLICKS = "province string, user_id bigint, ad_id string"
CATALOG = "ad_id string, category string"


@pytest.fixture
def log(spark):
    """Writes made-up log lines as a table and returns the table's folder."""
    def write(rows):
        root = new_run_dir(spark, "made-up-log")
        schema = "file_name string, line_no bigint, arrived_at timestamp, line string"
        spark.createDataFrame(rows, schema).write.parquet(f"{root}/agent_log.parquet")
        return root
    return write


def test_categories_are_told_apart_as_written(spark):
    catalog = spark.createDataFrame([("1", "Sport"), ("2", "sport"), ("3", "a.b`c"), ("4", None)], CATALOG)
    rows = [("p", 1, "1")] * 3 + [("p", 1, "2")] + [("q", 1, "3"), ("q", 1, "4"), ("q", 1, "9")]
    got = learning.category_shares(spark.createDataFrame(rows, CLICKS), catalog).orderBy("province").collect()
    assert [(r.province, r.shares, r.top_category) for r in got] == [("p", [0.75, 0.0, 0.25], "Sport"), ("q", [0.0, 1.0, 0.0], "a.b`c")]


def test_provinces_of_one_mix_share_a_cluster(spark, sf0001):
    rows = learning.cluster_provinces_by_ad_mix(spark, sf0001).collect()
    provinces = clicks.clicks_table(spark, sf0001, "province").distinct().count()
    assert 0 < len(rows) <= provinces and {r.cluster for r in rows} <= set(range(4))
    assert all(r.distance >= 0 and r.top_category for r in rows)


def test_a_wrong_year_hardly_moves_the_forecast(spark, log):
    def line(day, hour):
        return str(int(dt.datetime(2026, 3, day, hour, tzinfo=dt.timezone.utc).timestamp() * 1000)) + " north c 1 7"

    rows = [("f", d * 100 + i, dt.datetime(2026, 3, 9), line(d, 5)) for d in range(2, 7) for i in range(3)]
    old = str(int(dt.datetime(2001, 1, 1, 5, tzinfo=dt.timezone.utc).timestamp() * 1000)) + " north c 1 7"

    def forecast(lines):
        return {r.hour_start.hour: r.forecast for r in learning.forecast_hourly_clicks(spark, log(lines)).collect()}

    usual, odd = forecast(rows), forecast(rows + [("f", 1, dt.datetime(2026, 3, 9), old)])
    assert len(usual) == 24 and max(usual.values()) == pytest.approx(3.0)
    assert max(odd.values()) > 2


def test_every_clicking_user_gets_a_category(spark):
    catalog = spark.createDataFrame([("1", "cars"), ("2", "food"), ("3", None)], CATALOG)
    rows = [("p", 1, "1")] * 9 + [("p", 2, "2")] * 33 + [("p", 3, "9"), ("p", 4, "3"), ("p", 5, "3"), ("p", 6, "1"), ("p", 6, "1")]
    people = spark.createDataFrame([(1, 33, "F"), (2, 70, "m"), (4, 31, "f"), (5, 10, None)], "user_id bigint, age int, sex string")
    got = {r.user_id: (r.category, r.probability) for r in
           learning.likely_categories(spark.createDataFrame(rows, CLICKS), catalog, people).collect()}
    # User 4 follows its peer, user 1; users 3 and 5 have no such peers and follow everyone.
    assert got == {1: ("cars", 1.0), 2: ("food", 1.0), 3: ("food", 0.75), 4: ("cars", 1.0), 5: ("food", 0.75),
                   6: ("cars", pytest.approx((2 + 2 * 0.25) / 4))}


def test_copies_within_a_retry_file_were_not_delivered_before(spark, log):
    def at(hour):
        return dt.datetime(2026, 3, 1, hour)

    root = log([("a.retry.log", 1, at(1), "x"), ("a.retry.log", 2, at(2), "x"), ("a.retry.log", 3, at(3), "y"),
                ("b.log", 1, at(1), "y"), ("b.log", 2, at(5), "x"), ("c.log", 1, at(0), "y")])
    assert [tuple(r) for r in clicks.retry_file_report(spark, root).collect()] == [("a.retry.log", 3, 1, 3 * 3600)]


def test_sampled_clicks_are_near_the_true_counts(spark, sf001):
    estimate = {r.province: r.clicks_est for r in clicks.estimate_clicks_from_sample(spark, sf001, fraction=0.2).collect()}
    for province, n in clicks.clicks_table(spark, sf001, "province").groupBy("province").count().collect():
        # Five standard deviations of a binomial sample.
        assert abs(estimate.get(province, 0) - n) <= 5 * (n * 0.8 / 0.2) ** 0.5 + 5


def test_rows_are_tagged_with_the_partition_they_lie_in(spark, sf0001):
    tagged = clicks.tag_rows_with_partition(spark, sf0001)
    assert tagged.where(F.spark_partition_id() != F.col("partition")).count() == 0
    assert tagged.count() == clicks.raw_click_log(spark, sf0001).count()


def test_field_types_count_every_object(spark, odd_dir):
    counts = profiles.json_field_types(spark, odd_dir)
    n = profiles.profile_objects(profiles.profile_lines(spark, odd_dir)).count()
    assert {r[1] for r in counts.groupBy("field").agg(F.sum("count")).collect()} == {n}


def test_wide_id_gaps_are_shared_out(spark):
    ids = spark.createDataFrame([(5,), (7,), (1_000_000,), (1_000_002,)], "id bigint")
    got = students.first_free_ids(spark, ids, 35_000).orderBy("ordinal").collect()
    assert [r.ordinal for r in got] == list(range(1, 35_001))
    assert [r.new_id for r in got] == [6, *range(8, 35_007)]
    few = spark.createDataFrame([(1,), (3,), (4,)], "id bigint")
    assert sorted(r.new_id for r in students.first_free_ids(spark, few, 4).collect()) == [2, 5, 6, 7]
