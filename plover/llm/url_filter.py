"""Allow and block rules for URLs, looked up in cascades of Bloom filters.

A rule is a host and a path prefix, such as ``example.com/en/``. It fits the
host and its subdomains. To judge a URL, every host suffix and path prefix of
it that could be a rule is looked up, and the longest rule wins.

The rules are held as a Bloom filter cascade: the first filter encodes the
rules, the second the keys of the corpus that the first takes for rules by
mistake, the third the rules that the second takes for mistakes, and so on
until no mistake is left. Because the cascade is built over all keys of the
corpus, its answers for that corpus are exact, and pages are judged where they
lie, without a join.
"""

from __future__ import annotations

import math
from collections.abc import Iterable
from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plover.session import materialize, ship_package

# A cascade is sent to every task; rule lists that need more are refused.
MAX_CASCADE_BYTES = 256 << 20
_HASHES = 7
_MISTAKEN = 1 / 120  # share of keys mistaken on each level, at 10 bits a key
_CHUNK_BYTES = 1 << 16
_MIX = np.uint64(0x9E3779B97F4A7C15)
_URL = r"(?s)\A.*?://([^/?#]*)([^?#]*)"


def split_url(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or without ``://``."""
    url = F.coalesce(url, F.lit(""))
    host = F.translate(F.regexp_extract(url, _URL, 1), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    return host, F.regexp_extract(url, _URL, 2)


def _bit_positions(keys: np.ndarray, level: int, n_bits: int) -> np.ndarray:
    """Bit numbers of each key, one row per key; every level hashes anew."""
    with np.errstate(over="ignore"):
        a = keys.astype(np.uint64) + np.uint64(level + 1) * _MIX
        a = (a ^ (a >> np.uint64(30))) * np.uint64(0xBF58476D1CE4E5B9)
        a = (a ^ (a >> np.uint64(27))) * np.uint64(0x94D049BB133111EB)
        a ^= a >> np.uint64(31)
        step = (a >> np.uint64(32)) | np.uint64(1)
        return (a[:, None] + np.arange(_HASHES, dtype=np.uint64) * step[:, None]) % np.uint64(n_bits)


@dataclass(frozen=True)
class Cascade:
    """Bloom filters of alternating meaning, each a byte array."""

    levels: tuple[np.ndarray, ...] = ()

    def contains(self, keys: np.ndarray) -> np.ndarray:
        """True for listed keys, given as 64-bit hashes."""
        undecided, listed = np.arange(len(keys)), np.zeros(len(keys), dtype=bool)
        for level, bits in enumerate(self.levels):
            at = _bit_positions(keys[undecided], level, 8 * len(bits))
            found = ((bits[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=1)
            undecided = undecided[found]
            # Passing an even level speaks for a rule, passing an odd one against.
            listed[undecided] = level % 2 == 0
        return listed


def key_hash(key: Column) -> Column:
    return F.xxhash64(key)


def _filter_bytes(n_keys: int, mistaken: float) -> int:
    """Size of a filter of ``n_keys`` that takes a share of ``mistaken`` other keys for its own."""
    return max(8, math.ceil(n_keys * -_HASHES / math.log(1 - mistaken ** (1 / _HASHES)) / 8))


def _filter_bits(keys: DataFrame, level: int, universe_size: int = 0) -> np.ndarray:
    """The Bloom filter of a one-column table of key hashes, built in the tasks.

    With a ``universe_size`` the filter is made large enough, as far as the bound
    allows, for no more keys of that universe to be mistaken than it has itself.
    """
    n_keys = keys.count()
    n_bytes = _filter_bytes(n_keys, _MISTAKEN)
    if n_bytes > MAX_CASCADE_BYTES:
        raise ValueError(f"the rules need a filter of {n_bytes} bytes; at most {MAX_CASCADE_BYTES} are sent to tasks")
    if universe_size:
        # A key's bits follow from its first bit and a step. Keys that share both are
        # mistaken for each other, which is rare once a filter has more bits than the root of all keys.
        n_bytes = min(MAX_CASCADE_BYTES, max(_filter_bytes(n_keys, min(_MISTAKEN, n_keys / universe_size)),
                                             math.isqrt(universe_size)))

    def set_bits(frames: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        for frame in frames:
            at = np.unique(_bit_positions(frame["key"].to_numpy(), level, 8 * n_bytes))
            yield pd.DataFrame({"byte": (at >> np.uint64(3)).astype(np.int64),
                                "bits": np.left_shift(1, (at & np.uint64(7)).astype(np.int32))})

    def fill(chunk: pd.DataFrame) -> pd.DataFrame:
        filled = np.zeros(_CHUNK_BYTES, dtype=np.uint8)
        filled[chunk["byte"].to_numpy() % _CHUNK_BYTES] = chunk["bits"].to_numpy()
        return pd.DataFrame({"chunk": [chunk["byte"].iat[0] // _CHUNK_BYTES], "filled": [filled.tobytes()]})

    chunks = (keys.mapInPandas(set_bits, "byte bigint, bits int")
              .groupBy("byte").agg(F.bit_or("bits").alias("bits"))
              .groupBy(F.floor(F.col("byte") / _CHUNK_BYTES)).applyInPandas(fill, "chunk bigint, filled binary"))
    bits = np.zeros(n_bytes, dtype=np.uint8)
    for row in chunks.collect():
        part = bits[row.chunk * _CHUNK_BYTES:(row.chunk + 1) * _CHUNK_BYTES]
        part[:] = np.frombuffer(row.filled, dtype=np.uint8)[:len(part)]
    return bits


def _passing(keys: DataFrame, cascade: Cascade) -> DataFrame:
    """The keys that the cascade's last level lets through."""
    last, level = cascade.levels[-1], len(cascade.levels) - 1

    def passing(frames: Iterable[pd.DataFrame]) -> Iterable[pd.DataFrame]:
        for frame in frames:
            at = _bit_positions(frame["key"].to_numpy(), level, 8 * len(last))
            yield frame[((last[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8)) & 1).all(axis=1)]

    return keys.mapInPandas(passing, "key bigint")


def build_cascade(listed: DataFrame, universe: DataFrame, universe_size: int | None = None) -> Cascade:
    """A cascade that tells ``listed`` from all other keys of ``universe``.

    Both tables have one bigint column ``key``. The universe is read once, for
    the mistakes of the first filter; every later level works on what is left
    of those mistakes or of the listed keys. The first filter is sized by the
    universe, so that a few rules leave few mistakes in any corpus;
    ``universe_size`` may give an upper bound of its rows, to save counting them.
    """
    ship_package(listed.sparkSession)
    keys = materialize(listed.distinct(), "url-listed")
    if keys.isEmpty():
        return Cascade()
    cascade = Cascade((_filter_bits(keys, 0, universe.count() if universe_size is None else universe_size),))
    others = materialize(_passing(universe, cascade).distinct().join(keys, "key", "left_anti"), "url-mistakes")
    while not others.isEmpty():
        cascade = Cascade((*cascade.levels, _filter_bits(others, len(cascade.levels))))
        keys, others = others, materialize(_passing(keys, cascade), "url-mistakes")
    return cascade


def rule_shapes(rules: DataFrame) -> list[tuple[int, int]]:
    """The (host labels, path length) pairs that occur among the rules.

    Their number is bounded by the lengths of URLs, not by the number of rules.
    """
    shapes = rules.select(F.size(F.split("host", r"\.")).alias("labels"), F.length("path").alias("length")).distinct()
    return sorted((r.labels, r.length) for r in shapes.collect())


def candidate_keys(host: Column, path: Column, shapes: list[tuple[int, int]]) -> Column:
    """The URL's parts of those shapes as rule strings, longest first."""
    labels = F.size(F.split(host, r"\."))
    keys = [F.when((labels >= n) & (F.length(path) >= length),
                   F.concat(F.substring_index(host, ".", -n), F.substring(path, 1, length)))
            for n, length in shapes]
    longest_first = F.array_sort(F.array_compact(F.array(*keys)),
                                 lambda a, b: F.length(b) - F.length(a))
    return longest_first if keys else F.array().cast("array<string>")


def judge_urls(pages: DataFrame, rules: DataFrame, url_col: str = "url", default: str = "allow") -> DataFrame:
    """Add ``host``, ``path``, ``rule`` and ``verdict`` to every page.

    ``rules`` has string columns ``host``, ``path`` and ``verdict`` (``allow``
    or ``block``); rules with a null host or path are left out, and a rule
    listed with both verdicts blocks. ``rule`` is the longest fitting rule,
    null when there is none; the verdict is then ``default``. Of two rules of
    equal length the one with the longer host wins. Columns of the pages with
    those four names are replaced.
    """
    ship_package(pages.sparkSession)
    rules = rules.where("host is not null and path is not null")
    shapes = rule_shapes(rules)
    host, path = split_url(F.col(url_col))
    judged = pages.withColumns({"host": host, "path": path}).withColumn(
        "_keys", candidate_keys(F.col("host"), F.col("path"), sorted(shapes, reverse=True)))
    universe = judged.select(F.explode("_keys").alias("key")).select(key_hash(F.col("key")).alias("key"))
    of_rule = key_hash(F.concat("host", "path")).alias("key")
    all_keys = universe.unionByName(rules.select(of_rule))
    most_keys = pages.count() * len(shapes) + rules.count()
    cascades = [build_cascade(rules.where(F.col("verdict") == v).select(of_rule), all_keys, most_keys)
                for v in ("block", "allow")]
    shared = pages.sparkSession.sparkContext.broadcast(cascades)

    @F.pandas_udf("struct<place int, verdict string>")
    def first_listed(keys: pd.Series) -> pd.DataFrame:
        sizes = keys.map(len).to_numpy()
        flat = np.concatenate([np.empty(0, dtype=np.int64), *keys])
        block, allow = (c.contains(flat) for c in shared.value)
        row = np.repeat(np.arange(len(keys)), sizes)
        listed = np.flatnonzero(block | allow)
        rows, first = np.unique(row[listed], return_index=True)
        at = listed[first]
        starts = np.concatenate([[0], np.cumsum(sizes)])[:-1]
        place = np.zeros(len(keys), dtype=np.int32)
        place[rows] = at - starts[rows] + 1
        verdict = np.full(len(keys), default, dtype=object)
        verdict[rows] = np.where(block[at], "block", "allow")
        return pd.DataFrame({"place": place, "verdict": verdict})

    found = judged.withColumn("_found", first_listed(F.transform("_keys", key_hash)))
    return (found.withColumns({"rule": F.when(F.col("_found.place") > 0, F.get("_keys", F.col("_found.place") - 1)),
                               "verdict": F.col("_found.verdict")}).drop("_keys", "_found"))
