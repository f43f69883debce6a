"""The operators applied to the tables of a folder, with production settings.

Each function takes a session and the folder, works on the whole table, and
returns one row per document, page or query, with digests in place of long
results so that two runs can be compared.
"""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.llm import (decontamination, lexical_search, license_scan, quality, secret_scan, sentencepiece_bpe,
                        simhash, source_mix, topk_search, url_filter)
from plover.sources.tables import read_table

URL_RULES = [("com", "/", "allow"), ("example.com", "/en/", "block"), ("www.example.com", "/en/", "allow"),
             ("net", "/es/", "block"), ("net", "/fr/", "block")]
SHARDS = 24
SOURCE_WEIGHTS = (3, 1, 2)


def _joined_digest(values: Column, separator: str) -> Column:
    return F.sha2(F.array_join(values.cast("array<string>"), separator), 256)


def judge_page_urls(spark: SparkSession, root: str) -> DataFrame:
    """Whether each page's URL may be crawled, and the rule that says so."""
    rules = spark.createDataFrame(URL_RULES, "host string, path string, verdict string")
    return (url_filter.judge_urls(read_table(spark, root, "pages").select("page_id", "url"), rules)
            .select("page_id", "host", "path", "rule", "verdict"))


def model_path() -> str:
    """The SentencePiece model in the folder that TOKENIZER_DIR names."""
    return os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model")


def token_digests(docs: DataFrame, path: str | None = None) -> DataFrame:
    """Encode and decode whole texts; counts and digests of the ids and the decoded text."""
    model = sentencepiece_bpe.read_model(path or model_path())
    both = sentencepiece_bpe.round_trip(docs.select("doc_id", "text"), model)
    return both.select("doc_id", F.size("token_ids").cast("bigint").alias("n_tokens"),
                          _joined_digest(F.col("token_ids"), " ").alias("ids_sha256"),
                          F.sha2("decoded", 256).alias("decoded_sha256"))


def encode_documents(spark: SparkSession, root: str) -> DataFrame:
    """Every document as SentencePiece tokens, and back."""
    return token_digests(read_table(spark, root, "documents"))


def scan_secrets(spark: SparkSession, root: str) -> DataFrame:
    """Passwords, keys and other secrets in every document, by kind and place."""
    docs = read_table(spark, root, "documents").select("doc_id", "text")
    found = secret_scan.scan(docs, secret_scan.learn_from(docs)).select("doc_id", "secrets")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def count(kind: str) -> Column:
        return F.size(F.filter("secrets", lambda s: s["kind"] == kind)).cast("bigint").alias(f"n_{kind}")

    counts = [count(kind) for kind, *_ in secret_scan.BASE_KINDS]
    base = F.filter("secrets", lambda s: s["kind"] != secret_scan.RANDOM)
    return found.select("doc_id", *counts, F.sha2(listed(base), 256).alias("base_sha256"),
                        listed(F.col("secrets")).alias("spans"))


def benchmark_contamination(spark: SparkSession, root: str) -> DataFrame:
    """How much of every document repeats passages of benchmark items, and the items with near passages in it."""
    return (decontamination.contamination(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), near=True)
            .select("doc_id", "n_words", F.col("n_hit").cast("bigint").alias("n_hit"),
                    F.size("items").cast("bigint").alias("n_items"),
                    _joined_digest(F.col("items"), ",").alias("items_sha256"), "contaminated", "near_items"))


def simhash_groups(spark: SparkSession, root: str) -> DataFrame:
    """Every document's SimHash fingerprint and group of near duplicates."""
    return (simhash.near_duplicate_groups(read_table(spark, root, "documents"))
            .select("doc_id", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")).alias("fingerprint"), "component_id"))


def classify_quality(spark: SparkSession, root: str) -> DataFrame:
    """Every document's quality scores and whether it is good enough to keep."""
    docs = read_table(spark, root, "documents")
    model = quality.train(docs, read_table(spark, root, "labels"))
    return quality.classify(docs, model).select("doc_id", "text_score", "page_score", "score", "keep")


def nearest_embeddings(spark: SparkSession, root: str) -> DataFrame:
    """The 20 vectors with the highest inner product for every twentieth vector."""
    vectors = read_table(spark, root, "embeddings")
    return topk_search.top_k_neighbours(vectors, F.col("vec_id") % 20 == 0, k=20)


def document_licenses(spark: SparkSession, root: str) -> DataFrame:
    """The licence that every document is, or states in one of its lines."""
    return license_scan.find_licenses(read_table(spark, root, "documents"), license_scan.known_licenses(spark))


def mix_documents(spark: SparkSession, root: str) -> DataFrame:
    """How often each document is taken for a mix with half as many words again, sources weighing 3, 1 and 2 in turn."""
    return source_mix.mix_sources(read_table(spark, root, "documents"), SOURCE_WEIGHTS, growth=1.5, most=2)


def best_documents_per_item(spark: SparkSession, root: str) -> DataFrame:
    """The ten documents that fit each benchmark item best by its words."""
    return lexical_search.search(read_table(spark, root, "documents"), read_table(spark, root, "benchmark"), k=10)
