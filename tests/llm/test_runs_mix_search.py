"""Periodic runs, source mixing and ranked search against plain versions of their rules."""

from __future__ import annotations

import math
import random
import re
from collections import Counter

import pytest

from plover.llm import lexical_search, source_mix, text_runs

DOCS = "doc_id bigint, text string, source string"


def plain_runs(words, min_words):
    """Every run, by comparing the words with themselves shifted by every period."""
    runs = {}
    for period in range(1, len(words) // 2 + 1):
        same = [a == b for a, b in zip(words, words[period:])] + [False]
        start = 0
        for i, equal in enumerate(same):
            if not equal:
                if i + period - start >= max(min_words, 2 * period):
                    runs.setdefault((start, i + period - start), period)
                start = i + 1
    return sorted((s, n, p) for (s, n), p in runs.items())


def test_lyndon_words_of_every_place():
    rng = random.Random(3)
    for _ in range(200):
        word = [rng.randrange(3) for _ in range(rng.randrange(20))]

        def is_lyndon(w):
            return all(w < w[i:] for i in range(1, len(w)))

        longest = [max(j - i for j in range(i + 1, len(word) + 1) if is_lyndon(word[i:j])) for i in range(len(word))]
        assert text_runs.lyndon_array(word) == longest


def test_runs_against_every_period():
    rng = random.Random(4)
    for i in range(600):
        words = rng.choices("abcde"[:rng.randrange(1, 6)], k=rng.randrange(50))
        if i % 2 and words:
            words[7:] = (words[:rng.randrange(1, 9)] * 50)[:rng.randrange(60)]
        for least in (2, 12):
            found, short = text_runs.text_runs(" \n".join(words), least)
            runs = plain_runs(words, least)
            assert sorted(found) == runs
            assert short.split() == [w for i, w in enumerate(words) if not any(s + p <= i < s + n for s, n, p in runs)]


def test_run_columns_of_odd_rows(spark):
    texts = [None, "", " \t", "é " * 30, "a b " * 40_000, "a b c"]
    docs = spark.createDataFrame([(i // 2, t, "kept") for i, t in enumerate(texts)], "doc_id bigint, text string, runs string")
    rows = text_runs.find_runs(docs).select("text", "runs", "collapsed").collect()
    got = {r.text: ([tuple(x) for x in r.runs], r.collapsed) for r in rows}
    assert got == {None: ([], ""), "": ([], ""), " \t": ([], ""), texts[3]: ([(0, 30, 1)], "é"),
                   texts[4]: ([(0, 80_000, 2)], "a b"), texts[5]: ([], texts[5])}
    digests = text_runs.run_digests(text_runs.find_runs(docs)).where("length = 80000").first()
    assert (digests.n_runs, digests.start, digests.period, digests.exponent_milli) == (1, 0, 2, 40_000_000)
    assert text_runs.find_runs(docs.limit(0)).count() == 0


def mixed(rows, weights=(3, 1, 2), growth=1.5):
    return source_mix.mix_sources(rows, weights, growth).toPandas()


def test_sources_meet_their_targets(spark):
    rng = random.Random(5)
    rows = [(i, " w" * min(int(rng.paretovariate(1)) * 5, 3_000), f"s{i % 7 if i % 3 else 0}") for i in range(3_000)]
    docs = spark.createDataFrame(rows, DOCS)
    got = mixed(docs)
    assert len(got) == len(rows) and set(got.copies) <= {0, 1, 2} and (got.taken == got.copies * got["size"]).all()
    per_source = got.merge(docs.drop("text").toPandas()).groupby("source")
    target, longest = per_source.target.first(), per_source["size"].mean()
    assert ((per_source.taken.sum() - target).abs() <= longest).all()
    assert target.sum() == pytest.approx(1.5 * got["size"].sum())
    # Below their top, sources are in proportion to their weights.
    weight = dict(zip(sorted(target.index), [3, 1, 2] * 3))
    free = [s for s in target.index if target[s] < 1.999 * per_source["size"].sum()[s]]
    assert len({round(target[s] / weight[s], 6) for s in free}) == 1
    again = mixed(docs.repartition(5))
    assert dict(zip(again.doc_id, again.taken)) == dict(zip(got.doc_id, got.taken))


def test_every_document_keeps_its_expected_share(spark):
    # One source, to be halved: over many texts of like length, half of each size are taken.
    rows = [(i, "w " * (1 + i % 4), "s") for i in range(4_000)]
    got = mixed(spark.createDataFrame(rows, DOCS), growth=0.5)
    share = got.groupby("size").copies.mean()
    assert abs(got.taken.sum() - 5_000) <= 4 and ((share - 0.5).abs() < 0.07).all()


def test_mix_of_odd_rows(spark):
    rows = [(1, "a b c", None)] * 9 + [(None, "a b", None)] * 5 + [(2, None, "x"), (3, "", "x"), (4, "a", ""), (5, "b c", "")]
    got = mixed(spark.createDataFrame(rows, DOCS))
    assert len(got) == len(rows) and got["size"].sum() == 40
    assert set(got[got.doc_id.isin([2, 3])].taken) == {0}
    assert set(zip(got.source_size, got.target)) == {(37, 54.0), (3, 6.0), (0, 0.0)}
    assert abs(got[got.source_size == 37].taken.sum() - 54) <= 3
    assert len(mixed(spark.createDataFrame([], DOCS))) == 0


def plain_search(docs, items, k):
    def terms(text):
        found = re.findall(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+", text or "")
        return Counter(re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in found)

    corpus = [(i, c, c.total()) for i, c in ((i, terms(t)) for i, t in docs) if c]
    count, length = len(corpus), sum(n for *_, n in corpus)
    holding = Counter(t for _, c, _ in corpus for t in c)
    result = []
    for item_id, text in items:
        scores = []
        for i, c, n in corpus:
            m = 25 + 75 * n * count // length
            score = sum(q * math.floor(1000 * math.log((2 * count + 2) / (2 * holding[t] + 1))) * (10**9 * c[t] // (1000 * c[t] + 8 * m))
                        for t, q in terms(text).items() if t in c)
            if score > 0:
                scores.append((-score, i is None, i))
        result += [(item_id, rank, i, -s) for rank, (s, _, i) in enumerate(sorted(scores)[:k], 1)]
    return result


@pytest.mark.parametrize("block_bytes", [1 << 20, 100])
def test_search_against_all_pairs(spark, monkeypatch, block_bytes):
    monkeypatch.setattr(lexical_search, "BLOCK_BYTES", block_bytes)
    rng = random.Random(6)
    words = [f"w{int(rng.paretovariate(0.6))}" for _ in range(200)] + ["É", "é", "The", "the", "x9"]
    docs = [(i, ", ".join(rng.choices(words, k=int(rng.paretovariate(0.7)) % 400))) for i in range(700)]
    docs += [(i, docs[7][1]) for i in range(900, 940)] + [(None, docs[7][1]), (None, None), (1, "..."), (2, "w1 " * 20_000)]
    items = [(i, " ".join(rng.choices(words, k=rng.randrange(1, 40)))) for i in range(12)]
    items += [(20, None), (21, "?!"), (22, "unknown"), (23, docs[7][1]), (None, "the É")]
    frame = spark.createDataFrame(items + items[:2], "item_id bigint, text string")
    got = lexical_search.search(spark.createDataFrame(docs, "doc_id bigint, text string").repartition(3), frame, 7)
    assert sorted(map(repr, map(tuple, got.collect()))) == sorted(map(repr, plain_search(docs, items, 7)))


def test_search_of_empty_tables(spark):
    some = spark.createDataFrame([(1, "a b", "s")], DOCS)
    for docs, items in [(some.limit(0), some), (some, some.limit(0))]:
        assert lexical_search.search(docs, items, query_id="doc_id").count() == 0
