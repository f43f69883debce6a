"""The generic operators on small hand-made inputs with hand-derived results."""

from __future__ import annotations

import os
import random
from collections import Counter

import pytest
from pyspark.errors import PySparkException
from pyspark.sql import functions as F

from plover.functions.delimited import parse_delimited
from plover.operators import aggregates as agg
from plover.operators import joins, layout, metrics, ranking, sets, tables, transforms
from plover.operators.sampling import poisson_thresholds, sample_rows
from plover.operators.udf import map_partitions
from plover.sources.json import parse_json_lines, read_json
from plover.sources.values import from_range, from_values


KEYED = "k int, v int"


def keyed_rows(n=900, seed=1):
    """Key 0 has half of the rows; some keys are negative or null, some values null."""
    rng = random.Random(seed)
    return [(rng.choice([0, 0, 0, rng.randrange(-9, 9), rng.randrange(-9, 9), None]), rng.choice([None, *range(-50, 50)]))
            for _ in range(n)]


def by_key(rows):
    groups = {}
    for k, v in rows:
        groups.setdefault(k, []).append(v)
    return groups


def vals(df, col=None):
    return [r[0] if col is None else r[col] for r in df.collect()]


def test_range_slices_and_glom(spark):
    df = from_range(spark, -3, 40, 3)
    assert df.rdd.getNumPartitions() == 3
    slices = [r["values"] for r in layout.glom(df, "v").orderBy("partition").collect()]
    assert sum(slices, []) == list(range(-3, 41)) and max(map(len, slices)) - min(map(len, slices)) <= 1


def test_projection_filter_and_params(spark):
    rows = keyed_rows()
    df = from_values(spark, rows, KEYED)
    scaled = transforms.project_with_params(df, lambda f: [(F.col("v") * f).alias("x")], f=-3)
    assert Counter(vals(scaled)) == Counter(None if v is None else -3 * v for _, v in rows)
    assert Counter(vals(transforms.project(df, (-F.col("k")).alias("x")))) == Counter(None if k is None else -k for k, _ in rows)
    # A condition that is null keeps no row.
    kept = transforms.filter_rows(df, F.col("v") < F.col("k"))
    assert Counter(map(tuple, kept.collect())) == Counter((k, v) for k, v in rows if None not in (k, v) and v < k)


def test_map_values_and_flat_map(spark):
    kv = from_values(spark, [(7, "p"), (7, "q"), (9, "r")], "k int, v string")
    out = transforms.map_values(kv, "v", F.concat("v", F.lit("-x")))
    assert sorted(map(tuple, out.collect())) == [(7, "p-x"), (7, "q-x"), (9, "r-x")]
    nested = from_values(spark, [([1, 2],), ([],), (None,), ([3],)], "a array<int>")
    assert sorted(vals(transforms.flat_map(nested, "a"))) == [1, 2, 3]


def test_keyed_aggregates(spark):
    rows = keyed_rows()
    groups = by_key(rows)
    known = {k: [v for v in own if v is not None] for k, own in groups.items()}
    df = from_values(spark, rows, KEYED).repartition(6)
    assert dict(map(tuple, agg.count_by_key(df, ["k"]).collect())) == {k: len(own) for k, own in groups.items()}
    least = agg.reduce_by_key(df, ["k"], least=F.min("v"))
    assert dict(map(tuple, least.collect())) == {k: min(own, default=None) for k, own in known.items()}
    folded = agg.fold_by_key(df, ["k"], "v", 100, "t")
    assert dict(map(tuple, folded.collect())) == {k: 100 + sum(own) for k, own in known.items()}
    means = {r.k: r.mean for r in agg.mean_by_key(df, ["k"], "v").collect()}
    assert means == pytest.approx({k: sum(own) / len(own) if own else None for k, own in known.items()})
    gathered = {r.k: (Counter(r["values"]), r["t"]) for r in agg.group_by_key(df, ["k"], "v", total="t").collect()}
    assert gathered == {k: (Counter(own), sum(known[k]) if known[k] else None) for k, own in groups.items()}
    # Per key, the sum over the value's sign of the largest value there, or of 0 if that is larger.
    two = agg.two_level_aggregate(df.where("v is not null").withColumn("sign", F.signum("v")), ["k"], "sign", F.max("v"), F.sum, "out")
    assert dict(map(tuple, two.collect())) == {
        k: sum(max(0, *part) for part in ([v for v in own if v < 0], [v for v in own if v == 0], [v for v in own if v > 0]) if part)
        for k, own in known.items() if own}


def test_group_by_expr_keeps_sign_of_remainder(spark):
    df = from_range(spark, -6, 6)
    got = {r.k: r["values"] for r in agg.group_by_expr(df, F.col("v") % 4, "k", "v").collect()}
    assert got == {-3: [-3], -2: [-6, -2], -1: [-5, -1], 0: [-4, 0, 4], 1: [1, 5], 2: [2, 6], 3: [3]}


def test_distinct_and_exact_mean(spark):
    df = from_values(spark, [(v,) for v in [5, 5, 8, 9, 9, 2]], "v int")
    assert sorted(vals(agg.distinct_rows(df))) == [2, 5, 8, 9]
    m = agg.exact_mean(from_values(spark, [(5,), (6,), (10,), (12,), (None,)], "v int"), "v").first()
    assert (m.n, int(m.sum), m.mean) == (4, 33, 8.25)
    empty = agg.exact_mean(from_values(spark, [], "v int"), "v").first()
    assert empty.n == 0 and empty.mean is None


def test_side_metrics(spark):
    df = from_values(spark, [("hat",), ("sun",), ("rain",), ("path",)], "v string")
    assert metrics.accumulate_sum(from_range(spark, 1, 6), "v").first()[0] == 21
    observed, seen = metrics.observe(df, "letters", with_h=F.count_if(F.col("v").contains("h")))
    assert observed.count() == 4
    assert seen.get["with_h"] == 2


def test_sorting_and_positions(spark):
    df = from_values(spark, [(v,) for v in [7, -4, 7, 12, 0, -9]], "v int")
    assert vals(ranking.sort_by(df, F.col("v"))) == [-9, -4, 0, 7, 7, 12]
    kv = from_values(spark, [(30, "w"), (10, "x"), (20, "y")], "k int, v string")
    assert vals(ranking.sort_by_key(kv, ["k"]), "v") == ["x", "y", "w"]
    big = from_range(spark, 1, 5000, 7).withColumn("key", (F.col("v") * 7919) % 5003)
    pos = ranking.with_position(big, [F.col("key"), F.col("v")], "pos", partitions=5).collect()
    assert [r.pos for r in pos] == list(range(1, 5001))
    assert [r.key for r in pos] == sorted(r.key for r in pos)


def test_positions_of_many_wide_rows(spark):
    n = 400_000
    rows = spark.range(n).select(((F.col("id") * 7919) % n).alias("key"), F.repeat(F.lit("w"), 40).alias("wide"))
    placed = ranking.with_position(rows, [F.col("key")], "pos").select("pos", "key").cache()
    assert placed.agg(F.count("*"), F.count_distinct("pos"), F.count(F.when(F.col("pos") != F.col("key") + 1, 1))
                      ).first() == (n, n, 0)
    placed.unpersist()
    total = ranking.cumulative_sum(rows.withColumn("one", F.lit(1)), [F.col("key")], "one", "before", inclusive=False)
    assert total.where("before <> key").count() == 0 and total.count() == n


def test_top_k_breaks_ties_with_order(spark):
    counts = from_values(spark, [("north", "7", 3), ("north", "5", 2), ("north", "10", 1),
                                 ("north", "9", 1), ("south", "5", 1)],
                         "province string, ad string, clicks bigint")
    top = ranking.top_k_per_group(counts, ["province"], [F.desc("clicks"), F.asc("ad")], 3)
    got = sorted((r.province, r.rnk, r.ad) for r in top.collect())
    assert got == [("north", 1, "7"), ("north", 2, "5"), ("north", 3, "10"), ("south", 1, "5")]
    listed = ranking.top_k_as_list(counts, ["province"], [F.desc("clicks"), F.asc("ad")], 3,
                                   ["ad", "clicks"], "top").where("province = 'north'").first()
    assert [(x.ad, x.clicks) for x in listed.top] == [("7", 3), ("5", 2), ("10", 1)]


def test_union_keeps_repeats_and_checks_types(spark):
    left, right = keyed_rows(60, 2), keyed_rows(60, 3)
    both = sets.union_all(from_values(spark, left, KEYED), from_values(spark, right, KEYED).select("v", "k"))
    assert Counter(map(tuple, both.collect())) == Counter(left + right)
    with pytest.raises(ValueError):
        sets.union_all(both, both.select("k", F.col("v").cast("string")))


def test_inner_join_and_cogroup(spark):
    left, right = keyed_rows(300, 4), keyed_rows(40, 5)
    a, b = from_values(spark, left, KEYED), from_values(spark, right, "k int, w int")
    pairs = Counter((k, v, w) for k, v in left for j, w in right if k == j)
    joined = joins.inner_join(a, b, ["k"], null_safe=True).select(a["k"], "v", "w")
    assert Counter(map(tuple, joined.collect())) == pairs
    plain = joins.inner_join(a, b, ["k"]).count()
    assert plain == sum(n for (k, *_), n in pairs.items() if k is not None)
    lefts, rights = by_key(left), by_key(right[:9])
    for few, expected in ((right[:9], rights), ([], {})):
        both = joins.cogroup(a, from_values(spark, few, "k int, w int"), ["k"], ["v"], ["w"])
        got = {r.k: (Counter(x.v for x in r.left), Counter(x.w for x in r.right)) for r in both.collect()}
        assert got == {k: (Counter(lefts.get(k, [])), Counter(expected.get(k, []))) for k in lefts.keys() | expected.keys()}


def test_zip_pairs_rows_by_their_order(spark):
    names = [f"n{i:03}" for i in range(150)]
    shuffled = from_values(spark, [(n,) for n in random.Random(6).sample(names, 150)], "name string").repartition(4)
    zipped = joins.zip_rows(shuffled, from_range(spark, -10, 139), ["name"], ["v"])
    assert sorted(map(tuple, zipped.select("name", "v").collect())) == list(zip(names, range(-10, 140)))
    with pytest.raises(ValueError):
        joins.zip_rows(shuffled, from_range(spark, 1, 149), ["name"], ["v"])


@pytest.mark.parametrize("max_rows, planned", [(500_000, "BroadcastHashJoin"), (1, "SortMergeJoin")])
def test_lookup_is_broadcast_only_when_small(spark, monkeypatch, max_rows, planned):
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", -1)
    try:
        rows = keyed_rows()
        labels = from_values(spark, [(k, f"label {k}") for k in range(-9, 3)], "k int, label string")
        looked = joins.broadcast_lookup(from_values(spark, rows, KEYED), labels, "k", max_rows=max_rows)
        assert Counter(map(tuple, looked.collect())) == Counter((k, v, f"label {k}") for k, v in rows if k is not None and k < 3)
        assert planned in looked._jdf.queryExecution().executedPlan().toString()
    finally:
        spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")


def test_number_of_partitions(spark):
    df = from_values(spark, keyed_rows(), KEYED).repartition(7)
    assert layout.coalesce_partitions(df, 3).rdd.getNumPartitions() == 3
    assert layout.coalesce_partitions(df, 30).rdd.getNumPartitions() == 7
    even = layout.partition_profile(layout.rebalance(df, 4), 4).collect()
    assert sum(r.rows for r in even) == 900 and max(r.rows for r in even) - min(r.rows for r in even) <= 7


def test_placement_by_key_and_by_rule(spark):
    df = from_range(spark, -50, 30)
    placed = layout.with_partition_id(layout.partition_by_key(df, "v", 6)).collect()
    assert all(r.partition == r.v % 6 for r in placed) and len(placed) == 81
    by_sign = layout.partition_by_expr(df, 4, F.when(F.col("v") < 0, 3).otherwise(1))
    assert {r.partition: r.rows for r in layout.partition_profile(by_sign, 4).collect()} == {0: 0, 1: 31, 2: 0, 3: 50}


def test_tables_and_views(spark):
    rows = [("ash", 4, 35), ("birch", 5, 60)]
    df = tables.name_columns(from_values(spark, rows, "a string, b int, c int"), ["name", "id", "height"])
    assert df.columns == ["name", "id", "height"]
    with pytest.raises(ValueError):
        tables.name_columns(df, ["x"])
    assert vals(tables.select_by_position(df, 0)) == ["ash", "birch"]
    assert tables.conform(df, "id int, name string").columns == ["id", "name"]
    with pytest.raises(ValueError):
        tables.conform(df, "id bigint, name string")
    q = tables.sql_over_view(spark, df, "people", "SELECT name FROM people WHERE height > :m", {"m": 40})
    assert q.count() == 1
    name = tables.global_view(df, "people_all")
    assert spark.newSession().sql(f"SELECT count(*) FROM {name}").first()[0] == 2


def test_map_partitions_builds_once_per_partition(spark):
    def make():
        built = random.Random().random()  # made once, so equal for a partition's rows

        def fn(batch):
            return batch.assign(x=-batch["v"], built=built)
        return fn
    rows = map_partitions(from_range(spark, 1, 70, 3), make, "v bigint, x bigint, built double").collect()
    assert sorted(r.x for r in rows) == list(range(-70, 0)) and len({r.built for r in rows}) == 3


def test_sampling_thresholds_and_repeatability(spark):
    cdf = poisson_thresholds(2.0)
    assert abs(cdf[0] - 0.1353352832) < 1e-9 and cdf[-1] > 1 - 1e-14
    df = from_range(spark, 1, 20)
    a = sample_rows(df, 2.0, True, 1, ["v"])
    b = sample_rows(df.repartition(3), 2.0, True, 1, ["v"])
    assert sorted(vals(a)) == sorted(vals(b))


def test_parse_delimited_modes(spark):
    # Made-up log lines: one good, one short, one with a sixth field.
    lines = from_values(spark, [("1000 north c1 u1 7",), ("1000 north c1 u1 ",), ("1 s c u 5 extra",)],
                        "value string")
    fields = ["ts", "province", "city", "user", "ad"]
    dropped = parse_delimited(lines, fields, on_malformed="drop").collect()
    assert [(r.province, r.ad) for r in dropped] == [("north", "7"), ("s", "5")]
    assert parse_delimited(lines, fields, on_malformed="null").count() == 3
    with pytest.raises(PySparkException):
        parse_delimited(lines, fields, on_malformed="error").collect()


def test_json_readers(spark, tmp_path):
    # Made-up user records: three pretty-printed objects back to back, as one file.
    text = "".join('{\n  "name": "%s",\n  "age": %d\n}\n' % (n, a)
                   for n, a in [("Ada", 31), ("Bo", 47), ("Cyd", 20)])
    path = os.path.join(tmp_path, "users.json")
    with open(path, "w") as fh:
        fh.write(text)
    users = read_json(spark, path, layout="concatenated")
    expected = [("Ada", 31), ("Bo", 47), ("Cyd", 20)]
    assert sorted((r.name, r.age) for r in users.collect()) == expected
    assert users.agg(F.avg("age")).first()[0] == pytest.approx(98 / 3)
    lines = spark.read.text(path)
    parsed = parse_json_lines(lines)
    assert parsed.where("is_valid").count() == 0 and parsed.count() == 12
