"""Set operations with bag (multiset) semantics where the name implies them."""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from plover.operators.joins import DEFAULT_BROADCAST_MAX_ROWS, is_small
from plover.session import materialize

# A key filter has slots of 64 bits, at most so many. With one slot for
# KEYS_PER_SLOT keys or more, about one unlisted key in a hundred passes it.
MAX_FILTER_SLOTS = 1 << 20
KEYS_PER_SLOT = 6
_BITS_PER_KEY = 5


def _check_same_schema(left: DataFrame, right: DataFrame) -> None:
    lt = [(f.name, f.dataType.simpleString()) for f in left.schema.fields]
    rt = [(f.name, f.dataType.simpleString()) for f in right.schema.fields]
    if sorted(lt) != sorted(rt):
        raise ValueError(f"inputs differ in columns or types: {lt} vs {rt}")


def union_all(left: DataFrame, right: DataFrame) -> DataFrame:
    """Concatenate two inputs of the same record type, keeping duplicates.

    Columns are matched by name after checking that names and types agree,
    so a silent widening (say integer to string) cannot happen.
    """
    _check_same_schema(left, right)
    return left.unionByName(right)


def _match(left: DataFrame, right: DataFrame, how: str, small: bool) -> DataFrame:
    """Semi or anti join on all columns, null equal to null."""
    cond = reduce(lambda a, b: a & b, [left[c].eqNullSafe(right[c]) for c in left.columns])
    return left.join(F.broadcast(right) if small else right, cond, how)


def _slot_and_bits(columns: list[str], slots: int) -> tuple[Column, Column]:
    """The filter slot of a row, and the bits that it sets there."""
    h = F.xxhash64(*[F.col(c) for c in columns])
    bits = reduce(lambda a, b: a.bitwiseOR(b), [
        F.expr(f"shiftleft(1L, cast(shiftrightunsigned(_hash, {6 * i}) & 63 as int))") for i in range(_BITS_PER_KEY)])
    return F.pmod(F.xxhash64(h, F.lit(1)), F.lit(slots)), bits


def key_filter(keys: DataFrame, slots: int) -> DataFrame:
    """A Bloom filter of whole rows as a table ``(_slot, _listed)`` of at most ``slots`` rows.

    ``bit_or`` is a mergeable aggregate, so every task sends one row per slot
    at most.
    """
    slot, bits = _slot_and_bits(keys.columns, slots)
    return (keys.select(slot.alias("_slot"), F.xxhash64(*keys.columns).alias("_hash"))
            .select("_slot", bits.alias("_bits")).groupBy("_slot").agg(F.bit_or("_bits").alias("_listed")))


def flag_listed(rows: DataFrame, listed: DataFrame, slots: int, columns: list[str], flag: str) -> DataFrame:
    """Add ``flag``: false where the filter proves that a row is not listed.

    The filter is broadcast; its size is bounded by ``slots``.
    """
    slot, bits = _slot_and_bits(columns, slots)
    marked = rows.withColumns({"_slot": slot, "_hash": F.xxhash64(*columns)}).withColumn("_bits", bits)
    passes = F.coalesce(F.col("_listed").bitwiseAND(F.col("_bits")) == F.col("_bits"), F.lit(False))
    return (marked.join(F.broadcast(listed), "_slot", "left").withColumn(flag, passes)
            .drop("_slot", "_hash", "_bits", "_listed"))


def subtract(left: DataFrame, right: DataFrame, max_rows: int = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """Drop every left row that occurs on the right; keep the other repeats.

    Unlike ``DataFrame.subtract`` (which also de-duplicates) or
    ``exceptAll`` (which removes one copy per match), every copy of a matched
    row goes and every copy of an unmatched row stays. Rows match with null
    equal to null.

    The left rows are never shuffled. Up to ``max_rows`` distinct right rows are
    broadcast. Beyond that, a Bloom filter of them is: left rows that it rules
    out are certain results. Of the others only the distinct rows are joined to
    the right side, which leaves the few that had passed the filter by chance.
    """
    _check_same_schema(left, right)
    columns = left.columns
    keys = materialize(right.select(*columns).distinct(), "subtract-keys")
    if is_small(keys, max_rows):
        return _match(left, keys, "left_anti", small=True)
    slots = min(MAX_FILTER_SLOTS, keys.count() // KEYS_PER_SLOT + 1)
    flagged = materialize(flag_listed(left, key_filter(keys, slots), slots, columns, "_maybe"), "subtract-rows")
    suspects = flagged.where("_maybe").select(*columns)
    cleared = materialize(_match(suspects.distinct(), keys, "left_anti", small=False), "subtract-cleared")
    return (flagged.where("not _maybe").select(*columns)
            .unionByName(_match(suspects, cleared, "left_semi", small=is_small(cleared, max_rows))))


def intersection(left: DataFrame, right: DataFrame) -> DataFrame:
    """Distinct rows present on both sides.

    Each side is reduced to distinct rows, inside the tasks first, before the
    two are joined: a row repeated a million times crosses the network once
    per task.
    """
    _check_same_schema(left, right)
    return _match(left.distinct(), right.select(*left.columns).distinct(), "left_semi", small=False)
