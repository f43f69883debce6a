"""The pipeline's stages on made-up documents with odd ids, repeats and extra columns."""

from __future__ import annotations

import random

import pytest

import corpus_pipeline as pipeline
from plover.session import new_run_dir

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint, score string, row string"


def prose(seed, n=120):
    rng = random.Random(seed)
    return " ".join("".join(rng.choices("abcdefgh", k=rng.randrange(2, 8))) for _ in range(n))


@pytest.fixture
def docs(spark):
    def make(rows):
        return spark.createDataFrame([(i, t, "en", "s", len(t or ""), "own", "mine") for i, t in rows], DOCS)
    return make


def left(df):
    rows = df.collect()
    assert df.columns == [c.split()[0] for c in DOCS.split(", ")]
    assert all((r.score, r.row) == ("own", "mine") for r in rows)
    return sorted((r.doc_id or 0, r.text) for r in rows)


def test_one_row_of_each_group_stays(spark, docs):
    a, b, c = prose(1), prose(2), prose(3)
    # The same row twice; three copies, two without an id; a text that shares its id with a copy.
    rows = [(1, a), (1, a), (None, b), (None, b), (2, b), (2, c)]
    got = left(pipeline.keep_one_of_near_duplicates(spark, docs(rows), ""))
    assert sorted(t for _, t in got) == sorted([a, b, c])


def test_contaminated_rows_go_and_rows_with_their_id_stay(spark, docs):
    root, item = new_run_dir(spark, "made-up-benchmark"), prose(7, 40)
    spark.createDataFrame([(0, item)], "item_id bigint, text string").write.parquet(f"{root}/benchmark.parquet")
    words = item.split(" ")
    near = " ".join("changed" if i % 8 == 5 else w for i, w in enumerate(words))
    clean, long = prose(8), prose(9, 2_000) + " " + item
    rows = [(1, prose(4, 60) + " " + item), (1, clean), (None, near + " " + prose(5, 60)), (None, None), (3, long)]
    got = left(pipeline.drop_contaminated(spark, docs(rows), root))
    assert [t for _, t in got if t] == sorted([clean, long], key=lambda t: t == long) and len(got) == 3


def test_secrets_are_masked_and_the_rest_stays(spark, docs):
    secret = "token=abcdefghij1234567890"  # made up
    rows = [(1, prose(1) + " " + secret), (1, prose(2)), (None, None), (2, "")]
    df = pipeline.redact_secrets(spark, docs(rows), "")
    got = {r.text: r.n_chars for r in df.collect()}
    assert len(got) == 4 and not any(secret in (t or "") for t in got) and prose(2) in got
    assert all(n == len(t or "") for t, n in got.items())
    left(df)


def test_whole_pipeline(spark, sf0001):
    result = pipeline.run(spark, sf0001)
    n = spark.read.parquet(f"{sf0001}/documents.parquet").count()
    assert result.columns[0] == "doc_id" and 0.5 * n < result.count() < n
