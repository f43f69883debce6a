"""From raw documents to token counts: the training-data pipeline.

``STAGES`` lists the stages in order. Each takes the session, the documents
that the stage before it left, and the folder of the input tables, and returns
a DataFrame. All but the last return documents with the columns they came with;
between stages the result is written as Parquet and read again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.llm import decontamination, quality, queries, secret_scan, simhash
from plover.operators.joins import broadcast_lookup
from plover.session import materialize
from plover.sources.tables import read_table


def _numbered(docs: DataFrame) -> DataFrame:
    """Store the documents with a number for each row, and return ``(row, text, document)``.

    Ids may be null or shared, and rows may be equal, so documents are kept and left
    out by this number. Their columns lie in one, safe from columns of equal name.
    """
    stored = materialize(docs.select(F.monotonically_increasing_id().alias("row"), F.struct(*docs.columns).alias("document")),
                         "numbered-documents")
    return stored.withColumn("text", F.col("document.text"))


def _without(docs: DataFrame, rows: DataFrame) -> DataFrame:
    return broadcast_lookup(docs, materialize(rows, "documents-left-out"), "row", "left_anti").select("document.*")


def keep_good_quality(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out the documents that the quality classifier rejects."""
    model = quality.train(docs, read_table(spark, root, "labels"))
    rows = docs.select("text", "source", "lang", F.struct(*docs.columns).alias("document"))
    return quality.classify(rows, model).where("keep").select("document.*")


def keep_one_of_near_duplicates(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Keep the first document of every group of near duplicates."""
    rows = _numbered(docs)
    groups = simhash.near_duplicate_groups(rows, id_col="row")
    return _without(rows, groups.where("row <> component_id").select("row"))


def drop_contaminated(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Leave out documents of which the benchmark's passages make up too much.

    That is one word in twenty, in exact passages or in near ones.
    """
    rows = _numbered(docs)
    found = decontamination.contamination(rows, read_table(spark, root, "benchmark"), doc_id="row", near=True)
    return _without(rows, found.where("contaminated or near_contaminated").select("row"))


def redact_secrets(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Replace passwords, keys and other secrets in the texts by a mask."""
    rows = docs.select("text", F.struct(*docs.columns).alias("document"))
    found = secret_scan.scan(rows, secret_scan.learn_from(docs))
    clean = secret_scan.redact(F.col("text"), F.col("secrets"))
    changed = F.size("secrets") > 0
    own = {c: F.col("document").getField(c) for c in docs.columns}
    own["text"] = clean
    if "n_chars" in own:
        own["n_chars"] = F.when(changed, F.length(clean).cast("bigint")).otherwise(own["n_chars"])
    return found.select(*[value.alias(name) for name, value in own.items()])


def tokenize(spark: SparkSession, docs: DataFrame, root: str) -> DataFrame:
    """Encode the texts, decode them again, and return counts and digests."""
    return queries.token_digests(docs)


STAGES = [
    ("quality classifier", keep_good_quality),
    ("SimHash near-dedup", keep_one_of_near_duplicates),
    ("benchmark decontamination", drop_contaminated),
    ("secret scans", redact_secrets),
    ("SentencePiece encoding and decoding", tokenize),
]


def run(spark: SparkSession, root: str) -> DataFrame:
    """Apply all stages to the documents of ``root``."""
    docs = read_table(spark, root, "documents")
    for name, stage in STAGES:
        docs = materialize(stage(spark, docs, root), name.lower().replace(" ", "-"))
    return docs
