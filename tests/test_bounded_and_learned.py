"""Jobs with no exact SQL answer: sketches, samples, graphs and models,
checked against brute-force versions or their stated error bounds."""

from __future__ import annotations

import math
from collections import Counter, defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from plover.functions.clicklog import accepted_clicks, province_ad_pairs
from plover.operators.sampling import sample_rows
from plover.plans import clicks, graph, learning, scores


@pytest.fixture(scope="module", params=["sf0.01", "odd"])
def root(request, data_dir):
    return f"{data_dir}/{request.param}"


def test_approx_top_ads_within_bound(spark, root):
    pairs = province_ad_pairs(clicks.raw_click_log(spark, root)).collect()
    per = defaultdict(Counter)
    for p, a in pairs:
        per[p][a] += 1
    got = defaultdict(list)
    for r in clicks.approx_top_ads_per_province(spark, root).collect():
        got[r.province].append(r)
    assert set(got) == set(per)
    for p, counts in per.items():
        total = sum(counts.values())
        exact = sorted(counts.values(), reverse=True)
        c3 = exact[min(2, len(exact) - 1)]
        rows = sorted(got[p], key=lambda r: r.rnk)
        assert [r.rnk for r in rows] == list(range(1, min(3, len(counts)) + 1))
        for r in rows:
            assert counts[r.ad] >= c3 - 0.001 * total
            assert abs(r.clicks_est - counts[r.ad]) <= 0.001 * total


def test_approx_distinct_users_within_bound(spark, root):
    exact = Counter()
    seen = set()
    for r in accepted_clicks(clicks.raw_click_log(spark, root)).select("province", "user_id").collect():
        if (r.province, r.user_id) not in seen:
            seen.add((r.province, r.user_id))
            exact[r.province] += 1
    for r in clicks.approx_distinct_users_per_province(spark, root).collect():
        n = exact[r.province]
        assert abs(r.users_est - n) <= (0.05 * n if n >= 1000 else 50)


def test_score_quantiles_within_rank_error(spark, root):
    by_subject = defaultdict(list)
    for r in scores.exam_scores(spark, root).where("score is not null").collect():
        by_subject[r.subject].append(r.score)
    for r in scores.approx_score_quantiles_per_subject(spark, root).collect():
        vals = sorted(by_subject[r.subject])
        n = len(vals)
        assert r.n == n
        for q, v in [(0.25, r.p25), (0.5, r.p50), (0.75, r.p75), (0.9, r.p90)]:
            lo = sum(1 for x in vals if x < v)
            hi = sum(1 for x in vals if x <= v)
            assert lo <= q * n + 0.01 * n and hi >= q * n - 0.01 * n


def test_poisson_sample_is_repeatable_and_sized(spark, sf001):
    log = clicks.raw_click_log(spark, sf001)
    a = clicks.sample_click_lines(spark, sf001)
    b = sample_rows(log.repartition(7), 2.0, True, 42, ["file_name", "line_no"])
    assert sorted(map(tuple, a.collect())) == sorted(map(tuple, b.collect()))
    n = log.count()
    m = a.count()
    assert abs(m - 2 * n) <= 5 * math.sqrt(2 * n)
    kept = a.select("file_name", "line_no").distinct().count()
    distinct = log.select("file_name", "line_no").distinct().count()
    assert abs((1 - kept / distinct) - math.exp(-2.0)) <= 0.01


def test_sample_estimate_is_repeatable(spark, sf001):
    a = sorted(map(tuple, clicks.estimate_clicks_from_sample(spark, sf001).collect()))
    b = sorted(map(tuple, clicks.estimate_clicks_from_sample(spark, sf001).collect()))
    assert a == b


def _components(edges):
    parent = {}

    def find(x):
        parent.setdefault(x, x)
        while parent[x] != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_user = defaultdict(list)
    for u, a in edges:
        by_user[u].append(a)
        find(a)
    for ads in by_user.values():
        for a in ads[1:]:
            ra, rb = find(ads[0]), find(a)
            if ra != rb:
                parent[max(ra, rb)] = min(ra, rb)
    groups = defaultdict(list)
    for a in parent:
        groups[find(a)].append(a)
    return {a: (min(g), len(g)) for g in groups.values() for a in g}


def test_connected_components_match_union_find(spark):
    # Made-up click edges: two components and an isolated ad pair.
    edges = [(1, "10"), (1, "2"), (2, "2"), (2, "7"), (3, "9"), (3, "30"), (4, "5")]
    df = spark.createDataFrame(edges, "user_id bigint, ad_id string")
    got = {r.ad_id: (r.component, r.size) for r in graph.ad_components(df).collect()}
    assert got == _components(edges)


def test_coclick_components_on_tables(spark, sf0001):
    heavy = {r.user_id for r in clicks.heavy_click_users(spark, sf0001).collect()}
    edges = {(r.user_id, r.ad_id) for r in clicks.clicks_table(spark, sf0001).collect()
             if r.user_id not in heavy}
    got = {r.ad_id: (r.component, r.size) for r in graph.ad_coclick_components(spark, sf0001).collect()}
    assert got == _components(sorted(edges))


def test_pagerank_matches_power_iteration(spark):
    # Made-up bipartite click graph.
    edges = [(1, "a"), (1, "b"), (2, "b"), (3, "b"), (3, "c"), (4, "d"), (4, "a")]
    df = spark.createDataFrame(edges, "user_id bigint, ad_id string")
    users, ads = graph.pagerank_bipartite(df)
    nodes = sorted({("u", u) for u, _ in edges} | {("a", a) for _, a in edges})
    idx = {v: i for i, v in enumerate(nodes)}
    n = len(nodes)
    m = np.zeros((n, n))
    deg = Counter()
    for u, a in edges:
        deg[("u", u)] += 1
        deg[("a", a)] += 1
    for u, a in edges:
        m[idx[("a", a)], idx[("u", u)]] += 1 / deg[("u", u)]
        m[idx[("u", u)], idx[("a", a)]] += 1 / deg[("a", a)]
    r = np.full(n, 1 / n)
    for _ in range(2000):
        r = 0.15 / n + 0.85 * m @ r
    got = {("a", x.ad_id): x.score for x in ads.collect()}
    got.update({("u", x.user_id): x.score for x in users.collect()})
    for v, i in idx.items():
        assert abs(got[v] - r[i]) < 1e-9
    assert abs(sum(got.values()) - 1.0) < 1e-9


def test_pagerank_needs_few_rounds_on_a_graph_in_parts(spark):
    """Made-up graph whose parts are not linked, where plain rounds gain least: they take over forty."""
    edges = [(10 * part + u, f"{part}-{a}") for part in range(4) for u in range(part + 2) for a in range(3) if u != a]
    df = spark.createDataFrame(edges, "user_id bigint, ad_id string")
    users, ads = graph.pagerank_bipartite(df, max_rounds=24)
    rank_u, rank_a = ({r[0]: r[1] for r in side.collect()} for side in (users, ads))
    deg = Counter(u for u, _ in edges) + Counter(a for _, a in edges)
    n = len(deg)
    assert len(rank_u) + len(rank_a) == n
    for a, rank in rank_a.items():
        assert abs(rank - 0.15 / n - 0.85 * sum(rank_u[u] / deg[u] for u, b in edges if a == b)) < 1e-10
    for u, rank in rank_u.items():
        assert abs(rank - 0.15 / n - 0.85 * sum(rank_a[a] / deg[a] for v, a in edges if u == v)) < 1e-10


def test_exam_score_model_beats_mean(spark, sf001):
    preds = learning.predict_exam_score(spark, sf001)
    s = scores.exam_scores(spark, sf001).where("score is not null")
    train_mean = s.where(F.col("taken_at") < F.lit(learning.SCORE_SPLIT)).agg(F.avg("score")).first()[0]
    test_rows = s.where(F.col("taken_at") >= F.lit(learning.SCORE_SPLIT)).count()
    assert preds.count() == test_rows
    assert learning.rmse_ratio(preds, train_mean) <= 0.92
