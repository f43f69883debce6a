"""Reports on how users move and return, against reference SQL and plain Python."""

from __future__ import annotations

import datetime as dt
import random
from bisect import bisect_right

import pytest

from plover.operators.asof import asof_join
from plover.plans import behaviour, clicks_sql, scores, scores_sql, words, words_sql
from plover.plans.clicks import clicks_table
from plover.plans.profiles import history, kept_records, profile_lines
from tests.compare import assert_same_rows


@pytest.mark.parametrize("job, sql", [
    (behaviour.next_ad_transitions, clicks_sql.NEXT_AD_TRANSITIONS),
    (behaviour.user_retention_by_first_day, clicks_sql.USER_RETENTION_BY_FIRST_DAY),
    (behaviour.top_ad_pairs_by_shared_users, clicks_sql.TOP_AD_PAIRS_BY_SHARED_USERS),
    (scores.student_report_cards, scores_sql.STUDENT_REPORT_CARDS),
    (words.word_weights_per_file, words_sql.WORD_WEIGHTS_PER_FILE)])
def test_job_equals_its_sql(spark, sf001, odd_dir, job, sql):
    for root in (sf001, odd_dir):
        assert_same_rows(job(spark, root), sql, root)


def _at(seconds):
    return dt.datetime(2024, 1, 1) + dt.timedelta(seconds=seconds)


def test_latest_version_before_each_event(spark):
    rng = random.Random(9)
    # User 0 has most of the events, over many hours; user 5 has no version.
    events = [(rng.choice([0, 0, 0, 1, 2, 5, None]), _at(rng.randrange(200_000)), i) for i in range(3_000)] * 2
    versions = {(u, rng.randrange(200_000)) for u in (0, 1, 2, 3) for _ in range(30)}
    rows = [(u, _at(t), None if t % 7 == 0 else t) for u, t in versions] + [(None, _at(0), 1)]
    got = asof_join(spark.createDataFrame(events, "user long, at timestamp, n long"),
                    spark.createDataFrame(rows, "user long, since timestamp, age long"), ["user"], "at", "since", ["since", "age"])
    expected = []
    for user, at, n in events:
        own = sorted(v[1:] for v in rows if v[0] == user and user is not None)
        place = bisect_right([since for since, _ in own], at)
        expected.append((user, at, n, *(own[place - 1] if place else (None, None))))
    assert got.columns == ["user", "at", "n", "since", "age"]
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, expected))


def test_profiles_at_the_time_of_the_click(spark, sf0001, odd_dir):
    for root in (sf0001, odd_dir):
        by_user = {}
        for v in history(kept_records(profile_lines(spark, root))).collect():
            by_user.setdefault(v.user_id, []).append(v)
        expected = []
        for c in clicks_table(spark, root, "file_name", "line_no", "event_ts", "user_id", "ad_id").collect():
            held = [v for v in by_user.get(c.user_id, []) if v.valid_from <= c.event_ts and (v.valid_to is None or c.event_ts < v.valid_to)]
            assert len(held) <= 1
            expected.append((*c, *([held[0].valid_from, held[0].age, held[0].sex, held[0].province] if held else [None] * 4)))
        got = behaviour.clicks_with_profile_at_time(spark, root).collect()
        assert any(r.profile_from for r in got)
        assert sorted(map(repr, map(tuple, got))) == sorted(map(repr, expected))


@pytest.mark.parametrize("block", [4, 50])
def test_ad_pairs_over_blocks_of_ads(spark, block):
    rng = random.Random(10)
    visits = [(u, f"ad{int(rng.paretovariate(0.8)) % 40}") for u in range(400) for _ in range(4)] + [(999, f"ad{i}") for i in range(40)]
    users = {}
    for user, ad in visits:
        users.setdefault(ad, set()).add(user)
    pairs = sorted((-len(users[a] & users[b]), a, b) for a in users for b in users if a < b and users[a] & users[b])[:7]
    got = behaviour.ad_pairs_by_shared_users(spark.createDataFrame(visits * 2, "user_id long, ad_id string"), 7, block)
    assert sorted(map(tuple, got.collect())) == [(i, a, b, -n) for i, (n, a, b) in enumerate(pairs, 1)]
    assert behaviour.ad_pairs_by_shared_users(spark.createDataFrame([], "user_id long, ad_id string")).count() == 0
