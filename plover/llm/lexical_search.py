"""The best documents for every query text, by exact ranked word search.

A document's score for a query sums, over the query's terms, the term's weight (rare
terms weigh more) times its impact on the document (many occurrences in a short text
count more). Scores are whole numbers, so ties are real ties.

Most pairs of queries and documents are never scored. Similar queries and similar
documents are put in groups, and groups in larger groups. A group knows the highest
weight or impact of each term among its members, so two groups give a bound that no
pair of their members exceeds. Where it lies below the weakest score that still counts
for any query of the group, all those pairs are passed over at once.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from plover.operators.ranking import cumulative_sum, top_k_per_group
from plover.session import materialize, ship_package

# Queries are searched in blocks of so many bytes of text (and one query more).
BLOCK_BYTES = 1 << 20
# Members of the groups, from small to large.
QUERY_GROUPS = (1, 8)
DOC_GROUPS = (2, 16)
# Cells of the matrix that holds the documents a task looks at together.
_CELLS = 6_000_000
# One in so many documents is searched first, to know how high scores must be.
FIRST_ONE_IN = 50
# Stands for a missing id, which comes last among equal scores.
_NO_ID = (1 << 63) - 1

# Bytes of digits, letters and non-ASCII characters stay, A-Z as a-z; all others part terms.
_TERM_BYTES = bytes(b if b >= 0x80 or chr(b).isalnum() else 0x20 for b in range(256)).lower()


def terms(text: str | None) -> list[bytes]:
    """A text's terms in order: runs of digits, A-Z (lower-cased), a-z and non-ASCII characters."""
    return (text or "").encode("utf-8", "surrogatepass").translate(_TERM_BYTES).split()


def index_documents(docs: DataFrame, vocabulary: dict[bytes, int], id_col: str, text_col: str) -> DataFrame:
    """``(id, length, terms, counts)`` of every document that has a term.

    ``length`` counts all terms; the lists hold the numbers of those in the
    vocabulary, and how often each occurs.
    """
    def index(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        size = len(vocabulary)
        for batch in batches:
            lengths, known, ends = [], [], [0]
            for text in batch.column(1):
                words = terms(text.as_py())
                known.extend([vocabulary[w] for w in words if w in vocabulary])
                lengths.append(len(words))
                ends.append(len(known))
            row = np.repeat(np.arange(len(lengths)), np.diff(ends))
            cells, counts = np.unique(row * size + np.array(known, dtype=np.int64), return_counts=True)
            bounds = pa.array(np.searchsorted(cells, np.arange(len(lengths) + 1) * size), pa.int32())
            result = pa.RecordBatch.from_arrays(
                [batch.column(0), pa.array(lengths, pa.int64()),
                 pa.ListArray.from_arrays(bounds, pa.array(cells % max(size, 1), pa.int32())),
                 pa.ListArray.from_arrays(bounds, pa.array(counts, pa.int32()))], ["id", "length", "terms", "counts"])
            yield result.filter(pa.array(np.array(lengths) > 0))

    columns = docs.select(F.col(id_col).cast("bigint").alias("id"), F.col(text_col).cast("string").alias("text"))
    return columns.mapInArrow(index, "id bigint, length bigint, terms array<int>, counts array<int>")


def _alike_together(rows: np.ndarray, size: int) -> np.ndarray:
    """An order of rows in which groups of ``size`` are alike: halved along the direction of most spread."""
    if len(rows) <= size:
        return np.arange(len(rows))
    centred = rows - rows.mean(axis=0)
    along = centred[np.argmax((centred ** 2).sum(axis=1))]
    for _ in range(8):
        along = centred.T @ (centred @ along)
        along /= np.linalg.norm(along) or 1.0
    order = np.argsort(centred @ along, kind="stable")
    half = -(-len(rows) // size // 2) * size if len(rows) > 2 * size else size
    return np.concatenate([order[part][_alike_together(rows[order[part]], size)]
                           for part in (slice(half), slice(half, None))])


def _maxima(rows: np.ndarray, size: int) -> np.ndarray:
    return np.maximum.reduceat(rows, np.arange(0, len(rows), size), axis=0)


class _Searcher:
    """Searches documents for a block of queries and keeps the best ``k`` of each."""

    def __init__(self, weights: np.ndarray, k: int, floor: np.ndarray, total: int, total_length: int):
        self.k, self.total, self.total_length = k, total, total_length
        self.order = _alike_together(weights / (np.linalg.norm(weights, axis=1, keepdims=True) + 1e-9), QUERY_GROUPS[0])
        self.weights = weights[self.order]
        self.groups = [_maxima(self.weights, size) for size in QUERY_GROUPS]
        self.floor = np.maximum(floor[self.order], 1.0)
        self.best = [(np.empty(0), np.empty(0, dtype=np.int64)) for _ in weights]
        self.scored = 0

    def _impacts(self, lengths: list[int], ends: np.ndarray, numbers: np.ndarray, counts: np.ndarray) -> np.ndarray:
        impacts = np.zeros((len(lengths), self.weights.shape[1]))
        relative = np.array([25 + 75 * n * self.total // self.total_length for n in lengths], dtype=np.int64)
        row = np.repeat(np.arange(len(lengths)), np.diff(ends))
        impacts[row, numbers] = 1_000_000_000 * counts // (1000 * counts + 8 * relative[row])
        return impacts

    def search(self, ids: np.ndarray, lengths: list[int], ends: np.ndarray, numbers: np.ndarray, counts: np.ndarray) -> None:
        impacts = self._impacts(lengths, ends, numbers, counts)
        # Documents that suit the same queries go together, and among them those of like length.
        suits = np.argmax(impacts @ self.groups[1].T, axis=1)
        order = np.lexsort((lengths, suits))
        impacts, ids = impacts[order], ids[order]

        alive = np.ones((1, 1), dtype=bool)
        for doc_size, query_size, queries in reversed(list(zip(DOC_GROUPS, QUERY_GROUPS, self.groups))):
            weakest = np.minimum.reduceat(self.floor, np.arange(0, len(self.floor), query_size))
            bounds = _maxima(impacts, doc_size) @ queries.T
            if alive.size > 1:
                alive = alive.repeat(DOC_GROUPS[1] // doc_size, axis=0).repeat(QUERY_GROUPS[1] // query_size, axis=1)
                alive = alive[:bounds.shape[0], :bounds.shape[1]]
            alive = alive & (bounds >= weakest)
        for group in np.flatnonzero(alive.any(axis=0)):
            rows = np.flatnonzero(alive[:, group].repeat(DOC_GROUPS[0])[:len(ids)])
            first = group * QUERY_GROUPS[0]
            scores = impacts[rows] @ self.weights[first:first + QUERY_GROUPS[0]].T
            self.scored += scores.size
            for query, own in enumerate(scores.T, first):
                good = own >= self.floor[query]
                if good.any():
                    self._keep(query, own[good], ids[rows[good]])

    def _keep(self, query: int, scores: np.ndarray, ids: np.ndarray) -> None:
        scores, ids = (np.concatenate(both) for both in zip(self.best[query], (scores, ids)))
        top = np.lexsort((ids, -scores))[:self.k]
        self.best[query] = scores[top], ids[top]
        if len(top) == self.k:
            self.floor[query] = max(self.floor[query], scores[top[-1]])

    def results(self) -> pa.RecordBatch:
        query = np.repeat(self.order, [len(scores) for scores, _ in self.best])
        scores, ids = (np.concatenate(all_of) for all_of in zip(*self.best))
        return pa.RecordBatch.from_arrays(
            [pa.array(query, pa.int32()), pa.array(ids, mask=ids == _NO_ID), pa.array(scores.astype(np.int64))],
            ["query", "id", "score"])


def _best_in_tasks(index: DataFrame, weights: list[dict[int, int]], size: int, k: int, floor: np.ndarray,
                   total: int, total_length: int) -> DataFrame:
    """Each task's best documents per query: ``(query, id, score)``."""
    def search(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        table = np.zeros((len(weights), size))
        for row, own in zip(table, weights):
            row[list(own)] = list(own.values())
        searcher = _Searcher(table, k, floor, total, total_length)
        step = max(DOC_GROUPS[1], _CELLS // size)
        for batch in batches:
            for start in range(0, batch.num_rows, step):
                ids, lengths, numbers, counts = batch.slice(start, step).columns
                ends = np.concatenate([[0], np.cumsum(numbers.value_lengths().to_numpy())])
                searcher.search(ids.fill_null(_NO_ID).to_numpy(), lengths.to_pylist(), ends,
                                numbers.flatten().to_numpy(), counts.flatten().to_numpy().astype(np.int64))
        yield searcher.results()

    return index.mapInArrow(search, "query int, id bigint, score bigint")


def _search_block(docs: DataFrame, texts: list[str], k: int, id_col: str, text_col: str) -> DataFrame:
    """The best documents for a bounded number of query texts, as ``(query, rank, id, score)``."""
    queries = [Counter(terms(text)) for text in texts]
    vocabulary = {term: i for i, term in enumerate(sorted(set().union(*queries)))}
    index = materialize(index_documents(docs, vocabulary, id_col, text_col), "search-index")
    total, total_length = index.agg(F.count(F.lit(1)), F.coalesce(F.sum("length"), F.lit(0))).first()
    holding = dict(index.select(F.explode("terms").alias("term")).groupBy("term").count().collect())
    weight = {term: math.floor(1000 * math.log((2 * total + 2) / (2 * holding.get(i, 0) + 1))) for term, i in vocabulary.items()}
    weights = [{vocabulary[t]: n * weight[t] for t, n in query.items()} for query in queries]

    def best(part: DataFrame, floor: np.ndarray) -> DataFrame:
        found = _best_in_tasks(part, weights, max(len(vocabulary), 1), k, floor, total, total_length)
        return top_k_per_group(found, ["query"], [F.desc("score"), F.col("id").asc_nulls_last()], k, "rank")

    # Any k documents show how high a score must be at least to count.
    floor = np.zeros(len(queries))
    first = best(index.where(F.pmod(F.xxhash64("id", "length"), F.lit(FIRST_ONE_IN)) == 0), floor)
    for query, score in first.where(F.col("rank") == k).select("query", "score").collect():
        floor[query] = score
    return best(index, floor)


def search(docs: DataFrame, queries: DataFrame, k: int = 10, id_col: str = "doc_id", text_col: str = "text",
           query_id: str = "item_id", query_text: str = "text") -> DataFrame:
    """The ``k`` best documents for every query: ``(query id, rank, id, score)``.

    Ranks run from 1, by falling score and then by id, null ids last; documents
    with score 0 are left out. Null and termless texts find nothing and are never
    found. Repeated document rows are documents of their own; repeated query rows
    are one query, while one id with several texts is ranked for each of them.
    Ids of documents are integers below 2^63 - 1.
    """
    spark = docs.sparkSession
    ship_package(spark)
    asked = queries.select(F.col(query_id).alias("query_id"), F.coalesce(F.col(query_text), F.lit("")).alias("text")).distinct()
    blocks = materialize(
        cumulative_sum(asked.withColumn("bytes", F.octet_length("text") + 16), [F.col("query_id"), F.col("text")], "bytes", "before",
                       inclusive=False).withColumn("block", F.floor(F.col("before") / BLOCK_BYTES)), "search-queries")
    found = None
    for block, in blocks.select("block").distinct().orderBy("block").toLocalIterator():
        rows = blocks.where(F.col("block") == block).orderBy("before").select("query_id", "text").collect()
        names = spark.createDataFrame([(i, row.query_id) for i, row in enumerate(rows)],
                                      f"query int, query_id {asked.schema['query_id'].dataType.simpleString()}")
        own = _search_block(docs, [row.text for row in rows], k, id_col, text_col)
        own = materialize(own.join(F.broadcast(names), "query"), "search-results")
        found = own if found is None else found.unionByName(own)
    if found is None:
        found = blocks.select("query_id", F.lit(0).alias("rank"), F.lit(0).cast("bigint").alias("id"), F.lit(0).cast("bigint").alias("score"))
    return found.select(F.col("query_id").alias(query_id), "rank", F.col("id").alias(id_col), "score")
