"""Set operations against plain Python, with repeats, nulls and each way to join."""

from __future__ import annotations

import random

import pytest

from plover.operators import sets

PAIR = "user long, place string"


def _rows(df):
    return sorted(map(repr, map(tuple, df.collect())))


@pytest.mark.parametrize("max_rows", [500_000, 100, 0])
def test_subtract_keeps_repeats_of_unmatched_rows(spark, max_rows):
    rng = random.Random(8)
    some = [(rng.randrange(3_000) or None, rng.choice(["x", "", None])) for _ in range(12_000)]
    left = some[:6_000] + [(7_777, "hot")] * 3_000 + [(None, None)] * 5
    right = some[6_000:] + [(None, None)] * 2
    got = sets.subtract(spark.createDataFrame(left, PAIR), spark.createDataFrame(right, PAIR), max_rows)
    assert _rows(got) == sorted(repr(r) for r in left if r not in set(right))


def test_key_filter_has_no_false_negatives_and_few_false_positives(spark):
    keys, slots = spark.range(60_000), 10_000
    listed = sets.key_filter(keys, slots)
    flagged = sets.flag_listed(spark.range(120_000), listed, slots, ["id"], "maybe").where("maybe")
    assert listed.count() <= slots
    assert flagged.where("id < 60000").count() == 60_000
    assert flagged.where("id >= 60000").count() < 60_000 * 0.05


def test_intersection_is_distinct_and_matches_nulls(spark):
    left = spark.createDataFrame([(1, None)] * 3 + [(None, None), (2, "a"), (2, "b")], PAIR)
    right = spark.createDataFrame([(1, None), (None, None), (None, None), (2, "b"), (3, "a")], PAIR)
    assert _rows(sets.intersection(left, right)) == ["(1, None)", "(2, 'b')", "(None, None)"]
    assert sets.intersection(left, right.limit(0)).count() == 0
    assert sets.subtract(left, right.limit(0)).count() == left.count()
