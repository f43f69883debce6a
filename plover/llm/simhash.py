"""Near-duplicate documents by SimHash fingerprints.

A document's fingerprint has 64 bits; two documents are linked when their
fingerprints differ in at most ``max_bits`` bits, and linked documents form
groups. To find the links without comparing all pairs, a fingerprint is cut
into ``max_bits // 2 + 1`` segments, so few that one of them must differ in at
most one bit. Every fingerprint is indexed under its segments with each bit in
turn left out; fingerprints whose segments differ in that bit alone then meet
under an equal key, and their whole distance is checked there.
"""

from __future__ import annotations

from collections.abc import Iterator
from itertools import accumulate

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plover.operators.components import connected_components
from plover.session import materialize, ship_package

BITS = 64
HASH_SEED = 42
# Fingerprints compared with each other in one go; larger buckets are split.
BUCKET_ROWS = 4096
_LOWER = bytes.maketrans(b"ABCDEFGHIJKLMNOPQRSTUVWXYZ", b"abcdefghijklmnopqrstuvwxyz")


def simhash(text: str | None, shingle_words: int) -> int:
    """The 64-bit fingerprint of a whole text, as a signed integer.

    A-Z are lower-cased and the text is split at ASCII white space. Every run
    of ``shingle_words`` words, joined by spaces, is hashed with XXH64
    (repeats count); a shorter text is one run. A bit is set when more than
    half of the hashes have it. Null and wordless texts give 0.
    """
    words = (text or "").encode("utf-8", "surrogatepass").translate(_LOWER).split()
    if not words:
        return 0
    joined = b" ".join(words)
    ends = list(accumulate(len(w) + 1 for w in words))
    starts = [0, *ends[:-1]]
    digest = xxhash.xxh64_intdigest
    hashes = [digest(joined[a:b - 1], HASH_SEED)
              for a, b in zip(starts, ends[shingle_words - 1:] or ends[-1:])]
    bits = np.unpackbits(np.array(hashes, dtype="<u8").view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
    set_bits = 2 * bits.sum(axis=0, dtype=np.int64) > len(hashes)
    return int(np.packbits(set_bits, bitorder="little").view("<i8")[0])


def fingerprint(text: Column, shingle_words: int) -> Column:
    """``simhash`` as a column expression."""
    @F.pandas_udf("bigint")
    def of(texts: pd.Series) -> pd.Series:
        return pd.Series([simhash(t, shingle_words) for t in texts], dtype="int64")

    return of(text)


def _segments(max_bits: int) -> list[tuple[int, int]]:
    """(lowest bit, width) of each segment."""
    n = max_bits // 2 + 1
    cuts = [BITS * i // n for i in range(n + 1)]
    return [(a, b - a) for a, b in zip(cuts, cuts[1:])]


def _segment_value(value: Column, low: int, width: int) -> Column:
    shifted = F.shiftrightunsigned(value, low)
    return shifted if width == BITS else shifted.bitwiseAND(F.lit((1 << width) - 1).cast("bigint"))


def _keys_without_a_bit(segment_value: Column, low: int, width: int) -> list[Column]:
    """One key per bit of the segment: the bit's number and the other bits."""
    drop = [~(1 << i) if i < 63 else (1 << 63) - 1 for i in range(width)]
    return [F.xxhash64(F.lit(low + i), segment_value.bitwiseAND(F.lit(m).cast("bigint"))) for i, m in enumerate(drop)]


def _forest(a: np.ndarray, b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Links ``a[i]``-``b[i]`` reduced to one link per node, to its group's least node."""
    nodes, flat = np.unique(np.concatenate([a, b]), return_inverse=True)
    x, y = flat[:len(a)], flat[len(a):]
    root = np.arange(len(nodes))
    while True:
        low = np.minimum(root[x], root[y])
        new = root.copy()
        for at in (x, y, root[x], root[y]):
            np.minimum.at(new, at, low)
        new = new[new]
        if np.array_equal(new, root):
            break
        root = new
    linked = root != np.arange(len(nodes))
    return nodes[linked], nodes[root[linked]]


def _close_pairs(bucket: np.ndarray, value: np.ndarray, max_bits: int) -> tuple[np.ndarray, np.ndarray]:
    """Links between close values of equal buckets; rows are sorted by bucket."""
    a = b = np.empty(0, dtype=np.int64)
    lag, at = 1, np.flatnonzero(bucket[1:] == bucket[:-1])
    while at.size:
        differing = (value[at] ^ value[at + lag]).view(np.uint64)  # of signed numbers, absolute values would count
        near = at[np.bitwise_count(differing) <= max_bits]
        a, b = np.concatenate([a, value[near]]), np.concatenate([b, value[near + lag]])
        if len(a) > 1_000_000:
            a, b = _forest(a, b)
        lag += 1
        at = at[at + lag < len(bucket)]
        at = at[bucket[at] == bucket[at + lag]]
    return _forest(a, b)


def close_links(values: DataFrame, max_bits: int) -> DataFrame:
    """Links that connect all values within ``max_bits`` bits of each other.

    ``values`` has one bigint column of distinct fingerprints. Not every close
    pair is listed, but the links join exactly the values that chains of close
    pairs join. Keys that many values share are split into blocks, and every
    two blocks are compared in a group of their own.
    """
    ship_package(values.sparkSession)
    name = values.columns[0]
    value = F.col(name)
    segments = _segments(max_bits)
    keys = [k for low, width in segments for k in _keys_without_a_bit(_segment_value(value, low, width), low, width)]
    indexed = values.select(value.alias("value"), F.explode(F.array(*keys)).alias("bucket"))

    # A key's rows have one of two values in its segment, so counting those
    # finds every crowded key with a few rows per fingerprint.
    counted = (values.select(F.explode(F.array(*[
        F.struct(F.lit(i).alias("segment"), _segment_value(value, low, width).alias("part"))
        for i, (low, width) in enumerate(segments)])).alias("s"))
        .groupBy("s.segment", "s.part").count().where(F.col("count") > BUCKET_ROWS // 2))
    crowded = None
    for i, (low, width) in enumerate(segments):
        own = (counted.where(F.col("segment") == i)
               .select("count", F.explode(F.array(*_keys_without_a_bit(F.col("part"), low, width))).alias("bucket")))
        crowded = own if crowded is None else crowded.unionByName(own)
    crowded = materialize(crowded.groupBy("bucket").agg(
        F.ceil((F.sum("count") + BUCKET_ROWS // 2) / BUCKET_ROWS).cast("int").alias("blocks")), "simhash-crowded")
    if not crowded.isEmpty():
        block = F.pmod(F.xxhash64("value"), F.col("blocks")).cast("int")
        split = (indexed.join(crowded, "bucket")
                 .select("value", "bucket", block.alias("own"),
                         F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
                 .select("value", F.xxhash64("bucket", F.least("own", "other"), F.greatest("own", "other"))
                         .alias("bucket")))
        indexed = indexed.join(crowded, "bucket", "left_anti").select("value", "bucket").unionByName(split)

    def compare(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        bucket = value = np.empty(0, dtype=np.int64)

        def links(end: int) -> pa.RecordBatch:
            return pa.RecordBatch.from_arrays(
                [pa.array(x) for x in _close_pairs(bucket[:end], value[:end], max_bits)], ["a", "b"])

        for batch in batches:
            bucket = np.concatenate([bucket, batch.column("bucket").to_numpy()])
            value = np.concatenate([value, batch.column("value").to_numpy()])
            if len(bucket) < 50_000:
                continue
            whole = int(np.searchsorted(bucket, bucket[-1]))  # the last bucket may go on
            yield links(whole)
            bucket, value = bucket[whole:], value[whole:]
        yield links(len(bucket))

    return (indexed.repartition("bucket").sortWithinPartitions("bucket").select("bucket", "value")
            .mapInArrow(compare, "a bigint, b bigint"))


def near_duplicate_groups(docs: DataFrame, id_col: str = "doc_id", text_col: str = "text",
                          shingle_words: int = 4, max_bits: int = 4) -> DataFrame:
    """Fingerprint and group of every document: ``(id, fingerprint, component_id)``.

    ``component_id`` is the smallest id in the document's group (itself, when
    nothing is near). One row per input row: repeated rows share a group, null
    and wordless texts have fingerprint 0 and are linked like any other, and a
    null id is passed over when the smallest is taken. Texts are read once;
    equal fingerprints are merged before any comparison, so a text with any
    number of copies costs one entry.
    """
    ship_package(docs.sparkSession)
    prints = materialize(docs.select(F.col(id_col).alias("id"),
                                     fingerprint(F.col(text_col), shingle_words).alias("fingerprint")), "simhash-prints")
    values = materialize(prints.groupBy("fingerprint").agg(F.min("id").alias("first_id")), "simhash-values")
    groups = connected_components(close_links(values.select("fingerprint"), max_bits))
    grouped = (values.join(groups.withColumnRenamed("node", "fingerprint"), "fingerprint", "left")
               .select("fingerprint", "first_id", F.coalesce("component", "fingerprint").alias("component")))
    first = grouped.groupBy("component").agg(F.min("first_id").alias("component_id"))
    return (prints.join(grouped.join(first, "component").select("fingerprint", "component_id"), "fingerprint")
            .select(F.col("id").alias(id_col), "fingerprint", "component_id"))
