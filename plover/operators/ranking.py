"""Sorting, per-group top-k and 1-based positions."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from plover.session import materialize


def sort_by(df: DataFrame, *exprs: Column) -> DataFrame:
    """Total order on computed values (range-partitioned distributed sort)."""
    return df.orderBy(*exprs)


def sort_by_key(df: DataFrame, keys: Sequence[str], ascending: bool = True) -> DataFrame:
    """Total order on the key columns in one direction."""
    return df.orderBy(*keys, ascending=ascending)


def top_k_per_group(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int,
                    rank_col: str = "rnk") -> DataFrame:
    """At most ``k`` rows per group, ranked 1..k by ``order_by``.

    ``row_number`` never returns more than k rows (``rank`` could on ties),
    so callers must make ``order_by`` a total order within the group.
    Spark plans this with a partial ``WindowGroupLimit`` before the shuffle:
    each task sends at most k rows per group, so a hot group costs no more
    than a small one.
    """
    w = Window.partitionBy(*keys).orderBy(*order_by)
    return (df.withColumn(rank_col, F.row_number().over(w).cast("int"))
            .where(F.col(rank_col) <= k))


def top_k_as_list(df: DataFrame, keys: Sequence[str], order_by: Sequence[Column], k: int,
                  fields: Sequence[str], out: str) -> DataFrame:
    """Per group, the first ``k`` rows as an ordered array of structs."""
    ranked = top_k_per_group(df, keys, order_by, k, "_rnk")
    return (ranked.groupBy(*keys)
            .agg(F.sort_array(F.collect_list(F.struct("_rnk", *fields))).alias("_l"))
            .select(*keys, F.transform("_l", lambda s: F.struct(*[s[f].alias(f) for f in fields]))
                    .alias(out)))


def top_k_global(df: DataFrame, order_by: Sequence[Column], k: int,
                 rank_col: str = "rnk") -> DataFrame:
    """The first ``k`` rows overall, numbered 1..k.

    ``orderBy(...).limit(k)`` is planned as a per-task top-k followed by a
    merge of k rows per task, so only k rows per task cross the network.
    """
    top = df.orderBy(*order_by).limit(k)
    w = Window.orderBy(*order_by)
    return top.withColumn(rank_col, F.row_number().over(w).cast("int"))


def _store_in_order(df: DataFrame, order_by: Sequence[Column], partitions: int | None) -> DataFrame:
    """Write ``df`` range-partitioned and sorted, with each row's partition
    (``_pid``) and place in it (``_row``, from 0), and read it back.

    Range partitioning samples its input, so computing it a second time can
    cut the rows elsewhere. Everything that is counted per partition must
    therefore come from one stored copy.
    """
    ranged = (df.repartitionByRange(partitions, *order_by) if partitions
              else df.repartitionByRange(*order_by))
    pid = F.spark_partition_id()
    return materialize(
        ranged.sortWithinPartitions(*order_by)
        .withColumns({"_pid": pid, "_row": F.monotonically_increasing_id()})
        .withColumn("_row", F.col("_row").bitwiseAND(F.lit((1 << 33) - 1).cast("bigint"))), "ordered-rows")


def _before(totals: DataFrame, value: str) -> DataFrame:
    """Per partition, the sum of ``value`` over all earlier ones (one small row each)."""
    earlier = Window.orderBy("_pid").rowsBetween(Window.unboundedPreceding, -1)
    return totals.select("_pid", F.coalesce(F.sum(value).over(earlier), F.lit(0)).alias("_offset"))


def with_position(df: DataFrame, order_by: Sequence[Column], pos_col: str = "pos",
                  partitions: int | None = None) -> DataFrame:
    """Sort globally and number the rows 1, 2, 3, ... in that order.

    A window ``row_number`` with no partition would send every row to one
    task. Instead the sorted rows are stored once, range-partitioned; the row
    counts of the earlier partitions, bounded by the partition count, are
    broadcast back and added to each row's place in its own. Rows come out in
    position order. ``order_by`` must be a total order.
    """
    stored = _store_in_order(df, order_by, partitions)
    offsets = _before(stored.groupBy("_pid").agg(F.count(F.lit(1)).alias("_n")), "_n")
    return (stored.join(F.broadcast(offsets), "_pid")
            .withColumn(pos_col, F.col("_offset") + F.col("_row") + 1)
            .drop("_pid", "_row", "_offset").orderBy(pos_col))


def cumulative_sum(df: DataFrame, order_by: Sequence[Column], value: str, out: str,
                   inclusive: bool = True) -> DataFrame:
    """Running total of ``value`` in a global order, without a single-task window.

    The same scheme as ``with_position``: a running sum inside each stored
    range partition, plus the total of all earlier ones. With
    ``inclusive=False`` each row gets the total of the rows before it.
    """
    stored = _store_in_order(df, order_by, None)
    w = Window.partitionBy("_pid").orderBy("_row").rowsBetween(Window.unboundedPreceding, 0)
    offsets = _before(stored.groupBy("_pid").agg(F.sum(value).alias("_tot")), "_tot")
    running = F.col("_offset") + F.col("_run")
    if not inclusive:
        running = running - F.col(value)
    return (stored.withColumn("_run", F.sum(value).over(w)).join(F.broadcast(offsets), "_pid")
            .withColumn(out, running).drop("_pid", "_row", "_run", "_offset"))
