"""Keyed aggregation.

All reductions are built from Spark's declarative aggregates, so every one of
them runs as a partial (map-side) aggregate followed by a final merge after the
shuffle. A hot key therefore sends one partial row per task, not its rows.
Only ``group_by_expr`` and ``group_by_key`` materialise a group's values, and
they are meant for bounded groups.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def _cols(keys: Sequence[str | Column]) -> list[Column]:
    return [F.col(k) if isinstance(k, str) else k for k in keys]


def group_by_expr(df: DataFrame, key: Column, key_name: str, value: str,
                  out: str = "values") -> DataFrame:
    """Collect values under a computed key, as an ascending array.

    Values are gathered as structs so that nulls are kept, then sorted and
    unwrapped, giving a deterministic array whatever the input order.
    """
    return (df.groupBy(key.alias(key_name))
            .agg(F.sort_array(F.collect_list(F.struct(F.col(value).alias("v")))).alias("_s"))
            .select(key_name, F.transform("_s", lambda s: s["v"]).alias(out)))


def group_by_key(df: DataFrame, keys: Sequence[str], value: str, out: str = "values",
                 total: str | None = None) -> DataFrame:
    """Collect each key's values (sorted, nulls kept), optionally with their sum."""
    grouped = (df.groupBy(*keys)
               .agg(F.sort_array(F.collect_list(F.struct(F.col(value).alias("v")))).alias("_s"))
               .withColumn(out, F.transform("_s", lambda s: s["v"])).drop("_s"))
    if total:
        grouped = grouped.withColumn(
            total, F.aggregate(out, F.lit(0).cast("bigint"),
                               lambda acc, x: acc + F.coalesce(x, F.lit(0)).cast("bigint")))
    return grouped


def reduce_by_key(df: DataFrame, keys: Sequence[str | Column], **aggs: Column) -> DataFrame:
    """Associative reduction per key, e.g. ``clicks=F.count(F.lit(1))``."""
    return df.groupBy(*_cols(keys)).agg(*[expr.alias(name) for name, expr in aggs.items()])


def count_by_key(df: DataFrame, keys: Sequence[str | Column], out: str = "n") -> DataFrame:
    """Number of rows per key (word count, clicks per key)."""
    return reduce_by_key(df, keys, **{out: F.count(F.lit(1))})


def fold_by_key(df: DataFrame, keys: Sequence[str], value: str, zero, out: str) -> DataFrame:
    """Sum per key starting from ``zero``, applied once per key.

    Null values are skipped; a key whose values are all null gets ``zero``.
    """
    return df.groupBy(*keys).agg(
        (F.lit(zero) + F.coalesce(F.sum(value), F.lit(0))).cast("bigint").alias(out))


def aggregate_by_key(df: DataFrame, keys: Sequence[str], **aggs: Column) -> DataFrame:
    """Aggregation with separate within-task and merge steps.

    Spark derives both steps from the aggregate expression, so this is the
    same call as ``reduce_by_key``; it exists to name the pattern.
    """
    return reduce_by_key(df, keys, **aggs)


def two_level_aggregate(df: DataFrame, keys: Sequence[str], bucket: str | Column,
                        inner: Column, outer, out: str, zero=0) -> DataFrame:
    """Aggregate per (key, bucket), then combine those results per key.

    ``inner`` is evaluated per key and bucket and floored at ``zero``;
    ``outer`` is a function from the inner result column to the final
    aggregate. Passing ``F.spark_partition_id()`` as ``bucket`` reproduces a
    per-partition computation; passing a data column makes the result
    independent of layout.
    """
    bucket_col = F.col(bucket) if isinstance(bucket, str) else bucket
    first = (df.groupBy(*keys, bucket_col.alias("_bucket"))
             .agg(F.greatest(F.lit(zero), inner).alias("_inner")))
    return first.groupBy(*keys).agg(outer(F.col("_inner")).alias(out))


def mean_by_key(df: DataFrame, keys: Sequence[str], value: str,
                count: str = "n", total: str = "sum", mean: str = "mean") -> DataFrame:
    """Mean per key from a running (sum, count); null mean when count is 0."""
    return (df.groupBy(*keys)
            .agg(F.count(value).alias(count),
                 F.coalesce(F.sum(F.col(value).cast("bigint")), F.lit(0).cast("bigint")).alias(total))
            .withColumn(mean, F.try_divide(F.col(total).cast("double"), F.col(count).cast("double"))))


def distinct_rows(df: DataFrame) -> DataFrame:
    """Remove duplicate rows (null equals null)."""
    return df.distinct()


def exact_mean(df: DataFrame, value: str, count: str = "n", total: str = "sum",
               mean: str = "mean") -> DataFrame:
    """Mergeable exact mean of an integer column.

    The buffer is an exact decimal(38,0) sum and a count; partial buffers from
    each task are merged by adding, so the result does not depend on how
    rows are split. The mean is null when no value is present.
    """
    return (df.agg(F.count(value).alias(count),
                   F.sum(F.col(value).cast("decimal(38,0)")).alias("_sum"))
            .select(count,
                    F.coalesce(F.col("_sum"), F.lit(0).cast("decimal(38,0)"))
                    .cast("decimal(38,0)").alias(total),
                    F.try_divide(F.col("_sum").cast("double"),
                                 F.col(count).cast("double")).alias(mean)))
