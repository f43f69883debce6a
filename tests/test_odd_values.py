"""Rare values that jobs must take as they are. All rows are made up for the tests."""

from __future__ import annotations

import json

from pyspark.sql import functions as F

from plover.functions.profiles import lenient_age, split_objects
from plover.plans import clicks, learning
from plover.plans.profiles import sex_norm

LOG = "file_name string, line_no bigint, arrived_at timestamp, line string"
CATALOG = ("ad_id string, advertiser string, category string, label string, daily_budget double, "
           "created_at timestamp")


def write_log(spark, folder, lines, arrived="2026-03-05 00:00:00"):
    rows = spark.createDataFrame([("h/a.log", i, line) for i, line in enumerate(lines)],
                                 "file_name string, line_no bigint, line string")
    (rows.select("file_name", "line_no", F.lit(arrived).cast("timestamp").alias("arrived_at"), "line")
     .write.parquet(f"{folder}/agent_log.parquet"))


def test_categories_that_differ_by_case(spark, tmp_path):
    write_log(spark, tmp_path, ["1772500000000 north c 1 7", "1772500000000 north c 1 7", "1772500000000 south c 1 8"])
    spark.createDataFrame([("7", "x", "Sport", "a", None, None), ("8", "x", "sport", "b", None, None)], CATALOG
                          ).write.parquet(f"{tmp_path}/ad_catalog.parquet")
    got = {tuple(r) for r in clicks.province_category_grid(spark, str(tmp_path)).collect()}
    assert got == {("north", "Sport", 2), ("north", "sport", 0), ("south", "Sport", 0), ("south", "sport", 1)}


def test_carriage_return_in_a_field(spark, tmp_path):
    line = "1772500000000 nor\rth c 1 7"
    write_log(spark, tmp_path, [line])
    assert [r.line for r in clicks.export_clicks_as_text(spark, str(tmp_path)).collect()] == [line]


def test_forecast_ignores_a_future_clock_and_uses_short_logs(spark, tmp_path):
    day = 86_400_000
    lines = [f"{1772323200000 + d * day} north c 1 7" for d in range(5) for _ in range(3)]  # 1 to 5 March 2026
    write_log(spark, tmp_path, [*lines, "2088000000000 north c 1 7"], arrived="2026-03-05 12:00:00")
    rows = learning.forecast_hourly_clicks(spark, str(tmp_path)).collect()
    assert {str(r.hour_start)[:10] for r in rows} == {"2026-03-06"}
    assert abs(sum(r.forecast for r in rows) - 3) < 1e-9


def test_ages_with_a_small_fraction(spark):
    bodies = [(json.dumps({"age": 30}),), ('{"age": 30.0}',), ('{"age": 30.0000000001}',), ('{"age": "41"}',), ('{"age": 3e1}',)]
    ages = spark.createDataFrame(bodies, "body string").select(lenient_age(F.try_parse_json("body")).alias("age"))
    assert [r.age for r in ages.collect()] == [30, 30, None, 41, 30]


def test_deep_nesting_is_invalid_and_harmless():
    assert split_objects('{"a":' + "[" * 200_000 + "]" * 200_000 + "}") is None
    assert split_objects('{"a":[1]} {}') == ['{"a":[1]}', "{}"]


def test_white_space_around_sex(spark):
    rows = spark.createDataFrame([("\tF",), ("\u3000m ",), ("x",)], "sex string").select(sex_norm(F.col("sex")).alias("s"))
    assert [r.s for r in rows.collect()] == ["F", "M", None]
