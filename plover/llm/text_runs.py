"""Periodic runs: stretches of a text in which a group of words repeats back to back.

Menus, generated lists and stuck printers leave texts such as ``a b c a b c a b c``.
A run is a longest such stretch. Every run has a root, one period long, that is the
longest Lyndon word at its place under one of two orders of the words: some order,
or its reverse. So the longest Lyndon word at every place (the Lyndon array) under
both orders gives all candidates, and extending each as far as it repeats to the
left and right gives the runs.

The Lyndon arrays come from the first phase of a grouping suffix sorter: places are
grouped by their first word, and the groups are taken from the highest to the lowest.
Each place of a group is appended to the nearest earlier place of a lower group, whose
word thereby grows and moves up. Nothing has to be sorted to the end.
"""

from __future__ import annotations

from array import array

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plover.session import ship_package

RUNS = "array<struct<start:bigint,length:bigint,period:bigint>>"
_WORD = 4  # bytes of a word's number in the arrays that are compared


def lyndon_array(symbols: list[int]) -> list[int]:
    """Length of the longest Lyndon word that starts at each place."""
    places: dict[int, list[int]] = {}
    for i, symbol in enumerate(symbols):
        places.setdefault(symbol, []).append(i)
    # A group is known by where it starts in the order of all places; it ends
    # where the next one starts. Lists may hold places that have moved on.
    group, lists, end_of, start_of = [0] * len(symbols), {}, {}, {}
    start = 0
    for symbol in sorted(places):
        lists[start] = places[symbol]
        for i in places[symbol]:
            group[i] = start
        end_of[start] = end = start + len(places[symbol])
        start_of[end] = start
        start = end

    lengths, lower = [1] * len(symbols), [-1] * len(symbols)
    end = len(symbols)
    while end:
        start = start_of[end]
        own = sorted(i for i in lists.pop(start) if group[i] == start)
        appended: dict[int, int] = {}
        for i in own:
            passed, at = [], i - 1
            while at >= 0 and group[at] >= start:
                passed.append(at)
                at = lower[at]
            for j in passed:
                lower[j] = at
            lower[i] = at
            if at >= 0:
                appended[at] = appended.get(at, 0) + 1
        growing: dict[tuple[int, int], list[int]] = {}
        for at, times in appended.items():
            growing.setdefault((times, group[at]), []).append(at)
        for times, old in sorted(growing, reverse=True):
            moved = growing[times, old]
            top = end_of[old]
            new = top - len(moved)
            if new != old:
                lists[new], end_of[new], end_of[old] = moved, top, new
                start_of[top], start_of[new] = new, old
            for at in moved:
                group[at] = new
                lengths[at] += times * lengths[own[0]]
        end = start
    return lengths


def _common(numbers: bytes, a: int, b: int) -> int:
    """How many words from place ``a`` on equal those from the later place ``b`` on."""
    left, same, size = len(numbers) // _WORD - b, 0, 1

    def equal(count: int) -> bool:
        x, y = (a + same) * _WORD, (b + same) * _WORD
        return numbers[x:x + count * _WORD] == numbers[y:y + count * _WORD]

    while same + size <= left and equal(size):
        same += size
        size *= 2
    size = min(size, left - same + 1)  # the next difference, or the end, is so near
    while size > 1:
        half = size // 2
        if equal(half):
            same += half
            size -= half
        else:
            size = half
    return same


def runs_of(symbols: list[int], min_words: int) -> set[tuple[int, int, int]]:
    """All runs ``(start, length, period)`` of at least ``min_words`` and two periods."""
    n = len(symbols)
    forward, backward = array("i", symbols).tobytes(), array("i", symbols[::-1]).tobytes()
    runs = set()
    for order in (symbols, [-s for s in symbols]):
        reached: dict[int, int] = {}
        for i, period in enumerate(lyndon_array(order)):
            after = i + period
            if after <= reached.get(period, 0):
                continue  # lies in the last run of this period
            start = i - _common(backward, n - after, n - i)
            end = after + _common(forward, i, after)
            if end - start >= 2 * period:
                reached[period] = end
                if end - start >= min_words:
                    runs.add((start, end - start, period))
    return runs


def _repetitive_parts(numbers: np.ndarray, min_words: int) -> list[tuple[int, int]]:
    """Stretches that can hold runs.

    In a run, every word lies in a passage of half its least length that occurs
    twice. Equal hashes of unequal passages only make the stretches longer.
    """
    size = (min_words + 1) // 2
    if len(numbers) < max(min_words, 2):
        return []
    codes = (numbers.astype(np.uint64) + np.uint64(1)) * np.uint64(0x9E3779B97F4A7C15)
    codes ^= codes >> np.uint64(29)
    count = len(numbers) - size + 1
    hashes = np.zeros(count, dtype=np.uint64)
    for i in range(size):
        hashes = hashes * np.uint64(0xD6E8FEB86659FD93) + codes[i:i + count]
    order = np.argsort(hashes)
    same = hashes[order[1:]] == hashes[order[:-1]]
    if not same.any():
        return []
    twice = np.zeros(count, dtype=bool)
    twice[order[1:][same]] = twice[order[:-1][same]] = True
    edges = np.zeros(len(numbers) + 1, dtype=np.int64)
    edges[:count] += twice
    edges[size:] -= twice
    inside = np.concatenate([[False], edges.cumsum()[:-1] > 0, [False]])
    cuts = np.flatnonzero(inside[1:] != inside[:-1]).tolist()
    return [(a, b) for a, b in zip(cuts[::2], cuts[1::2]) if b - a >= min_words]


def text_runs(text: str | None, min_words: int) -> tuple[list[tuple[int, int, int]], str]:
    """A text's runs by start and period, and the text with one period left of each.

    Words are split at ASCII white space and joined by one space.
    """
    words = (text or "").encode("utf-8", "surrogatepass").split()
    known: dict[bytes, int] = {}
    numbers = [known.setdefault(word, len(known)) for word in words]
    runs = sorted((start + first, length, period)
                  for first, end in (_repetitive_parts(np.array(numbers), min_words) if len(known) < len(words) else [])
                  for start, length, period in runs_of(numbers[first:end], min_words))
    runs.sort(key=lambda run: (run[0], run[2]))
    if runs:
        kept = bytearray(b"\1") * len(words)
        for start, length, period in runs:
            kept[start + period:start + length] = bytes(length - period)
        words = [word for word, keep in zip(words, kept) if keep]
    return runs, b" ".join(words).decode("utf-8", "surrogatepass")


def runs_column(text: Column, min_words: int = 12) -> Column:
    """``struct<runs, collapsed>`` of whole texts, see ``text_runs``."""
    @F.arrow_udf(f"struct<runs:{RUNS},collapsed:string>")
    def find(texts: pa.Array) -> pa.Array:
        ends, flat, collapsed = [0], [], []
        for text in texts:
            runs, short = text_runs(text.as_py(), min_words)
            flat.extend(runs)
            ends.append(len(flat))
            collapsed.append(short)
        columns = np.array(flat, dtype=np.int64).reshape(-1, 3).T
        structs = pa.StructArray.from_arrays([pa.array(c) for c in columns], ["start", "length", "period"])
        return pa.StructArray.from_arrays([pa.ListArray.from_arrays(pa.array(ends, pa.int32()), structs),
                                           pa.array(collapsed, pa.string())], ["runs", "collapsed"])

    return find(text)


def find_runs(docs: DataFrame, text_col: str = "text", min_words: int = 12, runs_col: str = "runs",
              collapsed_col: str = "collapsed") -> DataFrame:
    """Add every document's periodic runs and its text without their repeats.

    A run has at least ``min_words`` words and two periods; ``start`` is a word
    number from 0. All rows and columns stay; columns already named like the new
    ones are replaced. Null, empty and wordless texts have no runs and collapse
    to an empty text.
    """
    ship_package(docs.sparkSession)
    found = docs.withColumn("_found_runs", runs_column(F.col(text_col), min_words))
    return (found.withColumns({runs_col: F.col("_found_runs.runs"), collapsed_col: F.col("_found_runs.collapsed")})
            .drop("_found_runs"))


def run_digests(found: DataFrame) -> DataFrame:
    """Per row of ``find_runs``, the number of runs, the longest run, and digests.

    Of equally long runs the first one is taken, then the one with the smallest
    period. All other columns stay.
    """
    longest = F.array_max(F.transform("runs", lambda r: F.struct(
        r["length"].alias("length"), (-r["start"]).alias("before"), (-r["period"]).alias("shorter"))))
    lines = F.transform("runs", lambda r: F.concat(F.concat_ws(",", r["start"], r["length"], r["period"]), F.lit("\n")))
    return (found.withColumn("_longest", longest)
            .withColumns({"n_runs": F.size("runs").cast("bigint"), "start": -F.col("_longest.before"),
                          "length": F.col("_longest.length"), "period": -F.col("_longest.shorter"),
                          "exponent_milli": F.expr("1000 * _longest.length div -_longest.shorter"),
                          "runs_sha256": F.sha2(F.array_join(lines, ""), 256),
                          "collapsed_sha256": F.sha2("collapsed", 256)})
            .drop("_longest", "runs", "collapsed"))
