"""Exact top-k search by inner product, pruned with segment statistics.

Vectors are cut into segments, and for each segment the mean and the deviation
are kept. They bound the distance of two vectors from below, and so their inner
product from above: within a segment of length n the product is at most
n * (mean * mean + deviation * deviation). The bound is taken with one long
segment first and with ever shorter ones for the vectors that are left; only
survivors are compared component by component. A vector is dropped only when
its bound is below the k-th score already found, so results are exact.

The bounds help where means or deviations differ much between vectors. Where
they are alike, nearly all pairs are compared.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plover.operators.ranking import top_k_per_group
from plover.session import materialize, ship_package

# Segments per vector at each resolution, coarse to fine.
RESOLUTIONS = (1, 4, 16)
# Components of all queries sent to the tasks at once.
BLOCK_VALUES = 4 << 20
# Scores held by a task at once.
_TILE = 4 << 20


def quantise(vector: Column, scale: int) -> Column:
    """``floor(scale * x)`` of every component; null where the vector is null,
    empty, or has a null or non-finite component."""
    values = vector.cast("array<double>")
    usable = F.forall(values, lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x) < F.lit(float("inf"))))
    return F.when(usable & (F.size(values) > 0), F.transform(values, lambda x: F.floor(x * scale).cast("double")))


def _summary(vectors: np.ndarray, segments: int) -> np.ndarray:
    """Rows whose inner products bound those of ``vectors`` from above."""
    parts = np.array_split(np.arange(vectors.shape[1]), min(segments, vectors.shape[1]))
    columns = []
    for part in parts:
        own = vectors[:, part]
        columns += [own.mean(axis=1) * np.sqrt(len(part)), own.std(axis=1) * np.sqrt(len(part))]
    return np.stack(columns, axis=1)


class _Best:
    """The k best (score, id) of every query so far, ties to the smaller id."""

    def __init__(self, queries: int, k: int):
        self.k = k
        self.scores = np.full((queries, k), -np.inf)
        self.ids = np.full((queries, k), np.iinfo(np.int64).max)

    def add(self, query: np.ndarray, ids: np.ndarray, scores: np.ndarray) -> None:
        """Take in candidate triples; ``query`` is sorted."""
        for q, start, end in zip(*_runs(query)):
            s = np.concatenate([self.scores[q], scores[start:end]])
            i = np.concatenate([self.ids[q], ids[start:end]])
            top = np.lexsort((i, -s))[:self.k]
            self.scores[q], self.ids[q] = s[top], i[top]


def _runs(values: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    keys, start = np.unique(values, return_index=True)
    return keys, start, np.append(start[1:], len(values))


def _search(queries: np.ndarray, query_ids: np.ndarray, vectors: np.ndarray, ids: np.ndarray, best: _Best) -> None:
    """Bring ``best`` up to date with these vectors."""
    query_sums = [_summary(queries, n) for n in RESOLUTIONS]
    step = max(1, _TILE // len(queries))
    for at in range(0, len(vectors), step):
        tile, tile_ids = vectors[at:at + step], ids[at:at + step]
        reach = best.scores[:, -1]
        rows = np.arange(len(queries))
        for own, n in zip(query_sums, RESOLUTIONS):
            # Rounding can lift a score over its bound by far less than this.
            bound = own[rows] @ _summary(tile, n).T
            possible = bound + 1e-9 * np.abs(bound) + 1e-6 >= reach[rows, None]
            kept_rows, kept = possible.any(axis=1), possible.any(axis=0)
            rows, tile, tile_ids = rows[kept_rows], tile[kept], tile_ids[kept]
            if not len(rows):
                break
        if not len(rows):
            continue
        scores = queries[rows] @ tile.T
        hit = (scores >= reach[rows, None]) & (tile_ids[None, :] != query_ids[rows, None])
        q, v = np.nonzero(hit)
        best.add(rows[q], tile_ids[v], scores[q, v])


def top_k_neighbours(vectors: DataFrame, is_query: Column, k: int = 20, id_col: str = "vec_id",
                     vector_col: str = "embedding", scale: int = 64) -> DataFrame:
    """The ``k`` highest-scoring other vectors of every query vector.

    Queries are the rows where ``is_query`` holds; every other row is a
    candidate. Scores are inner products of the components' ``floor(scale * x)``.
    Returns ``(query_id, rank, id, score)``, ranks from 1, equal scores to the
    smaller id, fewer rows where there are fewer candidates. Rows with a null id,
    and vectors that are null, empty or hold null or non-finite components, take
    no part; only vectors of equal length are compared. Repeated rows count once;
    an id with several vectors stands for the smallest of them, component by component.

    Queries go to the tasks in blocks of bounded size, one pass over the vectors
    each; a pass is written to the shared folder before the next begins.
    """
    spark = vectors.sparkSession
    ship_package(spark)
    usable = materialize(
        vectors.select(F.col(id_col).cast("bigint").alias("id"), quantise(F.col(vector_col), scale).alias("v"),
                       F.coalesce(is_query, F.lit(False)).alias("is_query"))
        .where("id is not null and v is not null")
        .groupBy("id").agg(F.min("v").alias("v"), F.max("is_query").alias("is_query")), "topk-vectors")
    lengths = usable.where("is_query").groupBy(F.size("v").alias("length")).count().collect()
    result = None
    for length, n_queries in sorted(map(tuple, lengths)):
        same = usable.where(F.size("v") == length)
        blocks = -(-n_queries * length // BLOCK_VALUES)
        for block in range(blocks):
            own = same.where(F.col("is_query") & (F.pmod(F.xxhash64("id"), F.lit(blocks)) == block)).select("id", "v")
            found = _search_block(same.select("id", "v"), own.toPandas(), k)
            found = found if blocks * len(lengths) == 1 else materialize(found, "topk-found")
            result = found if result is None else result.unionByName(found)
    if result is None:
        result = spark.createDataFrame([], "query_id bigint, id bigint, score bigint")
    return (top_k_per_group(result, ["query_id"], [F.desc("score"), F.col("id")], k, "rank")
            .select("query_id", "rank", F.col("id").alias(id_col), "score"))


def _search_block(vectors: DataFrame, queries: pd.DataFrame, k: int) -> DataFrame:
    """Each task's k best vectors for every query of one block."""
    shared = vectors.sparkSession.sparkContext.broadcast(
        (queries["id"].to_numpy(), np.array(queries["v"].tolist(), dtype=np.float64).reshape(len(queries), -1)))

    def search(frames: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        query_ids, own = shared.value
        best = _Best(len(own), k)
        for frame in frames:
            if len(own) and len(frame):
                _search(own, query_ids, np.stack(frame["v"].to_list()).astype(np.float64), frame["id"].to_numpy(), best)
        q, place = np.nonzero(np.isfinite(best.scores))
        yield pd.DataFrame({"query_id": query_ids[q], "id": best.ids[q, place],
                            "score": best.scores[q, place].astype(np.int64)})

    return vectors.mapInPandas(search, "query_id bigint, id bigint, score bigint")
