"""Joins: keyed inner joins, cogroup, positional zip and
size-checked broadcast lookups."""

from __future__ import annotations

from collections.abc import Sequence
from functools import reduce

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Largest lookup table (rows) that ``broadcast_lookup`` ships to every task.
# Above it the join falls back to a shuffle join.
DEFAULT_BROADCAST_MAX_ROWS = 500_000


def _key_cond(left: DataFrame, right: DataFrame, left_keys: Sequence[str],
              right_keys: Sequence[str], null_safe: bool):
    pairs = [(left[lk], right[rk]) for lk, rk in zip(left_keys, right_keys)]
    if null_safe:
        return reduce(lambda a, b: a & b, [lc.eqNullSafe(rc) for lc, rc in pairs])
    return reduce(lambda a, b: a & b, [lc == rc for lc, rc in pairs])


def inner_join(left: DataFrame, right: DataFrame, left_keys: Sequence[str],
               right_keys: Sequence[str] | None = None, null_safe: bool = False) -> DataFrame:
    """Inner equi-join; repeated keys multiply.

    With ``null_safe`` a null key matches a null key, as in keyed pair joins;
    by default SQL equality is used, so null keys match nothing.
    """
    right_keys = list(right_keys or left_keys)
    return left.join(right, _key_cond(left, right, left_keys, right_keys, null_safe), "inner")


def cogroup(left: DataFrame, right: DataFrame, keys: Sequence[str],
            left_values: Sequence[str], right_values: Sequence[str],
            left_out: str = "left", right_out: str = "right") -> DataFrame:
    """One row per key found on either side, with each side's values.

    Each side is aggregated to one row per key first (partial aggregation
    shrinks hot keys before the shuffle), then the two are full-outer joined.
    Values are collected as structs (so nulls are kept), sorted, and a
    missing side gives an empty array. Null keys form one group.
    """
    def side(df: DataFrame, values: Sequence[str], out: str) -> DataFrame:
        return (df.groupBy(*keys)
                .agg(F.sort_array(F.collect_list(F.struct(*values))).alias(out)))

    lg = side(left, left_values, left_out).alias("_l")
    rg = side(right, right_values, right_out).alias("_r")
    cond = reduce(lambda a, b: a & b, [F.col(f"_l.{k}").eqNullSafe(F.col(f"_r.{k}")) for k in keys])
    joined = lg.join(rg, cond, "full_outer")
    key_cols = [F.coalesce(F.col(f"_l.{k}"), F.col(f"_r.{k}")).alias(k) for k in keys]
    empty_l = F.array().cast(lg.schema[left_out].dataType)
    empty_r = F.array().cast(rg.schema[right_out].dataType)
    return joined.select(*key_cols,
                         F.coalesce(F.col(f"_l.{left_out}"), empty_l).alias(left_out),
                         F.coalesce(F.col(f"_r.{right_out}"), empty_r).alias(right_out))


def zip_rows(left: DataFrame, right: DataFrame, left_order: Sequence[str],
             right_order: Sequence[str]) -> DataFrame:
    """Pair the i-th row of ``left`` with the i-th row of ``right``.

    DataFrames have no row position, so each side is numbered by its own
    total order (see ``ranking.with_position``, which avoids a single-task
    window), and the numbers are equi-joined. Raises when the sides differ in
    length.
    """
    from plover.operators.ranking import with_position

    ln, rn = left.count(), right.count()
    if ln != rn:
        raise ValueError(f"zip_rows needs inputs of equal length, got {ln} and {rn}")
    lp = with_position(left, [F.col(c) for c in left_order], "_zip_pos")
    rp = with_position(right, [F.col(c) for c in right_order], "_zip_pos")
    return lp.join(rp, "_zip_pos").drop("_zip_pos")


def is_small(df: DataFrame, max_rows: int) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (stops counting early)."""
    return df.limit(max_rows + 1).count() <= max_rows


def broadcast_lookup(facts: DataFrame, lookup: DataFrame, on, how: str = "inner",
                     max_rows: int = DEFAULT_BROADCAST_MAX_ROWS) -> DataFrame:
    """Join ``facts`` to a small ``lookup`` table shipped whole to every task.

    The lookup side's size is checked first; within the bound it is
    broadcast, so the fact side is joined where it lies and never shuffled.
    Beyond the bound the join is left to the planner (a shuffle join),
    which is slower but cannot exhaust executor memory.
    """
    if is_small(lookup, max_rows):
        return facts.join(F.broadcast(lookup), on, how)
    return facts.join(lookup, on, how)
