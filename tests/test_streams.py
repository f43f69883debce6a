"""Streams: replayed over a table in parts, with a restart after each, they equal the batch jobs."""

from __future__ import annotations

import os
import random
from datetime import datetime, timedelta, timezone

import pytest

from plover.plans import clicks, clicks_sql, profiles
from plover.session import new_run_dir
from plover.sources.tables import TABLE_SCHEMAS
from plover.streaming import clicks as click_streams
from plover.streaming import replay
from plover.streaming.session_state import add_clicks
from plover.streaming.sources import log_stream
from tests.compare import assert_same_rows


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return os.path.join(data_dir, request.param)


def _rows(df):
    return sorted(map(tuple, df.collect()), key=repr)


@pytest.mark.parametrize("stream,batch", [
    (replay.top_ads_per_province, clicks.top_ads_per_province),
    (replay.ingest_click_log, clicks.ingest_click_log),
    (replay.dedup_click_lines, clicks.dedup_click_log),
    (replay.upsert_user_profiles, profiles.upsert_user_profiles),
    (replay.user_click_sessions, clicks.user_click_sessions),
])
def test_stream_equals_batch(spark, root, stream, batch):
    assert _rows(stream(spark, root)) == _rows(batch(spark, root))


def test_hourly_stream_matches_sql(spark, root):
    assert_same_rows(replay.hourly_clicks_per_province(spark, root), clicks_sql.HOURLY_CLICKS_PER_PROVINCE, root)


def test_hourly_stream_counts_lines_after_one_dated_in_the_future(spark):
    """Made-up log: a click every ten minutes, one of them dated years ahead."""
    first = datetime(2024, 5, 1, tzinfo=timezone.utc)
    out = new_run_dir(spark, "future-line")

    def land(numbers):
        rows = []
        for n in numbers:
            at = first + timedelta(minutes=10 * n)
            dated = at + timedelta(days=2000) if n == 5 else at
            rows.append(("made-up.log", n, at, f"{int(dated.timestamp() * 1000)} north town {n} 7"))
        spark.createDataFrame(rows, TABLE_SCHEMAS["agent_log"]).write.parquet(f"{out}/landing/{numbers[0]}")
        click_streams.start_hourly_clicks(log_stream(spark, f"{out}/landing", None), f"{out}/hours",
                                          f"{out}/checkpoint").awaitTermination()

    def hours(ended):
        found = click_streams.read_hourly_clicks(spark, f"{out}/hours", ended=ended)
        return [r.clicks for r in found.orderBy("window_start").collect()]

    land(range(0, 20))  # the last line arrives at 03:10, so only the hour from 00:00 is final
    assert hours(ended=False) == [5]
    land(range(20, 49))
    assert hours(ended=False) == [5, 6, 6, 6, 6, 6]
    assert sum(hours(ended=True)) == 49


def test_clicks_in_any_order_give_the_same_sessions():
    """Made-up clicks, added in batches out of order, against one pass over them in order."""
    rng = random.Random(3)
    for gap in (0, 5, 40):
        clicks_made = [(rng.randrange(600), rng.choice("abcd")) for _ in range(rng.randrange(1, 120))]
        expected = []
        for at, ad in sorted(clicks_made):
            if not expected or at - expected[-1][1] > gap:
                expected.append([at, at, 0, set()])
            expected[-1][1] = at
            expected[-1][2] += 1
            expected[-1][3].add(ad)
        found = []
        for start in range(0, len(clicks_made), 7):
            found = add_clicks(found, clicks_made[start:start + 7], gap)
        assert found == [(s, e, n, sorted(ads)) for s, e, n, ads in expected]


def test_a_forgotten_hour_is_joined_to_its_late_clicks(spark):
    """Made-up state of one hour, begun anew for a late click that lies inside an earlier session."""
    minute, out = 60 * 1_000_000, new_run_dir(spark, "late-click")
    rows = [(7, 0, 1, [(0, 5 * minute, 2, ["a"])], 0),
            (7, 0, 1, [(0, 20 * minute, 3, ["a", "b"])], 1),
            (7, 0, 9, [(10 * minute, 10 * minute, 1, ["c"])], 2),
            (7, 1, 9, [(49 * minute, 61 * minute, 2, ["a"]), (95 * minute, 95 * minute, 1, ["a"])], 2)]
    (spark.createDataFrame(rows, f"{click_streams.OUTPUT_SCHEMA}, batch bigint")
     .write.partitionBy("batch").parquet(out))
    found = click_streams.read_sessions(spark, out).orderBy("session_start").collect()
    assert [(r.clicks, r.distinct_ads) for r in found] == [(6, 3), (1, 1)]


def test_session_state_is_kept_by_built_in_aggregates(spark, capsys):
    """Made-up log in two parts: the later one repeats a line and closes the gap between two sessions."""
    first = datetime(2024, 5, 1, tzinfo=timezone.utc)
    out = new_run_dir(spark, "session-state")

    def land(part, clicks_made):
        rows = [("made-up.log", part * 10 + n, first + timedelta(days=part),
                 f"{int((first + timedelta(minutes=m)).timestamp() * 1000)} north town 7 {ad}")
                for n, (m, ad) in enumerate(clicks_made)]
        spark.createDataFrame(rows, TABLE_SCHEMAS["agent_log"]).write.parquet(f"{out}/landing/{part}")
        query = click_streams.start_sessions(log_stream(spark, f"{out}/landing", None), f"{out}/parts", f"{out}/checkpoint")
        query.awaitTermination()
        found = click_streams.read_sessions(spark, f"{out}/parts").orderBy("session_start").collect()
        return query, [(r.clicks, r.distinct_ads) for r in found]

    assert land(0, [(0, "a"), (10, "b"), (50, "a"), (200, "c")])[1] == [(2, 2), (1, 1), (1, 1)]
    query, found = land(1, [(10, "b"), (29, "d"), (230, "c"), (261, "c")])
    assert found == [(4, 3), (2, 1), (1, 1)]
    capsys.readouterr()
    query.explain()
    plan = capsys.readouterr().out
    # A call of Python for every user and hour takes far longer than the clicks in it.
    assert "StateStoreSave" in plan and "TransformWithState" not in plan
