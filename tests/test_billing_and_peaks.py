"""Billing, recovery, open sessions, reach, correlations and phrases, against reference SQL and plain Python."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from plover.plans import behaviour, billing, clicks, clicks_sql, recovery, scores, scores_sql, words, words_sql
from plover.session import new_run_dir
from tests.compare import assert_same_rows

START = dt.datetime(2024, 1, 1)


@pytest.mark.parametrize("job, sql", [
    (recovery.recover_rejected_clicks, clicks_sql.RECOVER_REJECTED_CLICKS),
    (billing.billable_clicks_per_ad, clicks_sql.BILLABLE_CLICKS_PER_AD),
    (behaviour.peak_open_sessions_per_day, clicks_sql.PEAK_OPEN_SESSIONS_PER_DAY),
    (scores.subject_score_correlations, scores_sql.SUBJECT_SCORE_CORRELATIONS),
    (words.phrases_in_corpus, words_sql.PHRASES_IN_CORPUS)])
def test_job_equals_its_sql(spark, sf001, odd_dir, job, sql):
    for root in (sf001, odd_dir):
        assert_same_rows(job(spark, root), sql, root)


@pytest.mark.parametrize("at_once", [3, 1_000])
def test_repeats_within_a_day_are_billed_once(spark, at_once):
    rng = random.Random(4)
    hours = {(1, "a"): [0, 20, 30, 50], (2, "a"): [5, 5, 29], (3, "b"): [7]}
    hours[9, "b"] = [rng.randrange(400) for _ in range(300)]  # a crawler
    expected = set()
    for pair, own in hours.items():
        last = None
        for hour in sorted(own):
            if last is None or hour >= last + 24:
                last = hour
                expected.add((*pair, hour))
    rows = [(*pair, START + dt.timedelta(hours=h)) for pair, own in hours.items() for h in own]
    got = billing.billed_clicks(spark.createDataFrame(rows * 2, "user_id long, ad_id string, event_ts timestamp"), at_once=at_once).collect()
    zero = int(START.replace(tzinfo=dt.timezone.utc).timestamp())
    assert {(1, "a", 0), (1, "a", 30)} <= expected and (1, "a", 50) not in expected
    assert sorted((r.user_id, r.ad_id, (r.t // 1_000_000 - zero) // 3600) for r in got) == sorted(expected)


def test_peaks_by_counting_at_every_instant(spark):
    rng = random.Random(5)
    spans = [(s, s + rng.choice([0, 0, 50, 700, 3_000])) for s in (rng.randrange(6_000) for _ in range(80))]  # minutes
    spans += [(7_200, 7_210), (7_210, 7_220)]  # they touch
    expected = []
    for day in sorted({m // 1440 for s, e in spans for m in range(s, e + 1)}):
        at_once = {m: sum(s <= m <= e for s, e in spans) for m in range(day * 1440, day * 1440 + 1440)}
        top = max(at_once.values())
        expected.append((day, top, min(m for m, n in at_once.items() if n == top)))
    rows = [tuple(START + dt.timedelta(minutes=m) for m in span) for span in spans]
    sessions = spark.createDataFrame(rows, "session_start timestamp, session_end timestamp")
    for slot in (behaviour.MINUTE_US, behaviour.HOUR_US * 7):
        got = behaviour.open_sessions_peak(sessions, slot).orderBy("day").collect()
        assert [((r.day - START.date()).days, r.peak, int((r.peak_at - START).total_seconds()) // 60) for r in got] == expected
    assert expected[-1][1] == 2
    assert behaviour.open_sessions_peak(sessions.limit(0)).count() == 0


def test_recovery_moves_rows_once(spark):
    lines = ["1700000000000 North Port 7 a1", "1700000000  North\tNew Port 8 a2 more", " 1700000000000 North Port 9 a3",
             "1700000000000 North Port x", "1700000000000 North Port 99999999999999999999 a4", "", "- North Port 1 a5"]
    log = spark.createDataFrame([("f", i, START, line) for i, line in enumerate(lines)],
                                "file_name string, line_no long, arrived_at timestamp, line string")
    table = new_run_dir(spark, "ingest")
    clicks.ingest(log, table)
    for _ in range(2):
        got = recovery.recover(spark, table).orderBy("line_no").collect()
        assert [(r.line_no, r.city, r.user_id, r.ad_id) for r in got] == [(1, "New Port", 8, "a2"), (2, "Port", 9, "a3")]
        assert sorted(r.line_no for r in clicks.ingested_clicks(spark, table).collect()) == [0, 1, 2]
        assert sorted(r.line_no for r in clicks.ingested_quarantine(spark, table).collect()) == [3, 4, 5, 6]


def test_correlation_needs_two_different_scores(spark):
    rows = [(1, "art", 3), (1, "law", 5), (2, "art", 4), (2, "law", 5), (1, "zen", 1), (2, "zen", 2), (2, "zen", 0), (3, "ice", 9), (3, "art", None)]
    got = scores.subject_correlations(spark.createDataFrame(rows, "student_id long, subject string, score int")).collect()
    assert {(r.subject_a, r.subject_b): (r.students, r.r) for r in got} == {
        ("art", "law"): (2, None), ("art", "zen"): (2, pytest.approx(1.0)), ("law", "zen"): (2, None)}


def test_each_ad_adds_the_most_new_users(spark, sf0001, odd_dir):
    for root in (sf0001, odd_dir):
        by_ad = {}
        for r in clicks.clicks_table(spark, root, "user_id", "ad_id").collect():
            by_ad.setdefault(r.ad_id, set()).add(r.user_id)
        expected, reached = [], set()
        while len(expected) < 20:
            ad = min(by_ad, key=lambda a: (-len(by_ad[a] - reached), a))
            new = by_ad[ad] - reached
            if not new:
                break
            reached |= new
            expected.append((len(expected) + 1, ad, len(by_ad[ad]), len(new), len(reached)))
        assert sorted(map(tuple, behaviour.ads_with_widest_joint_reach(spark, root).collect())) == expected
    few = [(1, "b"), (2, "b"), (1, "a"), (2, "a"), (3, "a"), (4, "c"), (4, "c")]
    got = behaviour.widest_joint_reach(spark.createDataFrame(few, "user_id long, ad_id string"))
    assert sorted(map(tuple, got.collect())) == [(1, "a", 3, 3, 3), (2, "c", 1, 1, 4)]
    assert behaviour.widest_joint_reach(spark.createDataFrame([], "user_id long, ad_id string")).count() == 0


def test_pairs_stay_within_a_line(spark):
    lines = spark.createDataFrame([("New York, new",), ("york. , NEW york",), ("alone",), ("",), (None,)], "line string")
    got = {(r.first_word, r.second_word): (r.n, r.lift) for r in words.word_pairs(lines).collect()}
    assert got == {("new", "york"): (2, pytest.approx(2.0)), ("york", "new"): (2, pytest.approx(2.0))}
