"""Physical layout: partition counts, key placement and skew reports.

These are the controls a Spark user applies to size output files, place keys
together for later joins and find skewed or empty partitions.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def coalesce_partitions(df: DataFrame, n: int) -> DataFrame:
    """Merge into at most ``n`` partitions without a shuffle; never adds any."""
    return df.coalesce(n)


def rebalance(df: DataFrame, n: int) -> DataFrame:
    """Shuffle into exactly ``n`` partitions of near-equal size.

    Round-robin placement ignores the data's keys, so a province holding a
    tenth of the rows cannot make one partition larger than the others.
    """
    return df.repartition(n)


def partition_id_of(key: Column, n: int) -> Column:
    """Non-negative ``key mod n`` as an int partition number; null key -> 0."""
    return F.coalesce(F.pmod(key, F.lit(n)).cast("int"), F.lit(0))


def partition_by_key(df: DataFrame, key: str | Column, n: int) -> DataFrame:
    """Place each row in partition ``key mod n`` (integer keys).

    ``repartition(n, key)`` hashes the key and so does not give ``key mod n``;
    ``repartitionById`` places rows at exactly the computed partition.
    """
    col = F.col(key) if isinstance(key, str) else key
    return df.repartitionById(n, partition_id_of(col, n))


def partition_by_hash(df: DataFrame, keys: Sequence[str], n: int) -> DataFrame:
    """Co-locate equal keys of any type (placement is Spark's hash)."""
    return df.repartition(n, *keys)


def partition_by_expr(df: DataFrame, n: int, rule: Column) -> DataFrame:
    """Place rows by a caller's rule: ``rule`` gives the partition number.

    The rule must evaluate to an int in [0, n).
    """
    return df.repartitionById(n, rule.cast("int"))


def with_partition_id(df: DataFrame, out: str = "partition") -> DataFrame:
    """Tag each row with the index of the partition that holds it."""
    return df.withColumn(out, F.spark_partition_id())


def all_partitions(spark: SparkSession, n: int, out: str = "partition") -> DataFrame:
    """Partition numbers 0..n-1, so reports can show empty partitions."""
    return spark.range(0, n, 1, 1).select(F.col("id").cast("int").alias(out))


def glom(df: DataFrame, value: str, n: int | None = None, out: str = "values",
         partition: str = "partition") -> DataFrame:
    """One row per partition with the ascending array of its values.

    With ``n``, partitions 0..n-1 are all reported, empty ones with ``[]``.
    Each partition's values travel to one task, so use it on partitions that
    fit in memory.
    """
    grouped = (df.groupBy(F.spark_partition_id().alias(partition))
               .agg(F.sort_array(F.collect_list(value)).alias(out)))
    if n is None:
        return grouped
    empty = F.array().cast(grouped.schema[out].dataType)
    return (all_partitions(df.sparkSession, n, partition).join(grouped, partition, "left")
            .select(partition, F.coalesce(F.col(out), empty).alias(out)))


def partition_profile(df: DataFrame, n: int | None = None, out: str = "rows",
                      partition: str = "partition") -> DataFrame:
    """Rows per partition, to find skew; with ``n`` empty partitions show 0."""
    counts = df.groupBy(F.spark_partition_id().alias(partition)).agg(F.count(F.lit(1)).alias(out))
    if n is None:
        return counts
    return (all_partitions(df.sparkSession, n, partition).join(counts, partition, "left")
            .select(partition, F.coalesce(F.col(out), F.lit(0)).cast("bigint").alias(out)))
