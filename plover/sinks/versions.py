"""Tables that are merged into, of which only the touched parts are rewritten.

A table's rows lie in parts, by day or by a hash of their key. A merge writes new
versions of the parts it touches beside the old ones, and then commits them all by
adding one small file to the table's list of commits. Readers take the committed
version of every part. So a merge that dies half-way changes nothing, and readers are
never disturbed. One merge at a time may run on a table.
"""

from __future__ import annotations

import time
from collections.abc import Callable, Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from plover.session import materialize

_COMMITS = "part string, version bigint"


def hash_part(*keys: str, parts: int = 16) -> Column:
    """A part by the hash of a key; a table must always be merged with the same ``parts``."""
    return F.pmod(F.xxhash64(*keys), F.lit(parts))


def read_parts(spark: SparkSession, path: str, schema: T.StructType, parts: Sequence[str] | None = None) -> DataFrame:
    """The committed rows of the table at ``path``, or of some of its parts.

    A missing table is empty. Only the list of parts comes to the driver.
    """
    # Appending no rows makes a missing list and leaves an existing one as it is.
    spark.createDataFrame([], _COMMITS).write.mode("append").parquet(f"{path}/commits")
    commits = spark.read.schema(_COMMITS).parquet(f"{path}/commits")
    if parts is not None:
        commits = commits.join(spark.createDataFrame([(p,) for p in parts], "part string"), "part", "left_semi")
    current = commits.groupBy("part").agg(F.max("version").alias("version")).collect()
    if not current:
        return spark.createDataFrame([], schema)
    return spark.read.schema(schema).parquet(*[f"{path}/data/version={r.version}/part={r.part}" for r in current])


def merge_parts(spark: SparkSession, path: str, schema: T.StructType, part: Column, changes: DataFrame,
                merge: Callable[[DataFrame, DataFrame], DataFrame]) -> DataFrame:
    """Merge ``changes`` into the table at ``path`` and return the table.

    ``part`` names a row's part from its columns, with letters, digits and hyphens
    only; both ``changes`` and the table have those columns. ``merge(current,
    changes)`` gets the current rows of the parts that occur in ``changes``, and
    returns their new rows. It must leave rows in every such part.
    """
    part = part.cast("string")
    stored = materialize(changes, "merge-changes")
    touched = [r[0] for r in stored.select(part).distinct().collect()]
    if touched:
        version = f"{path}/data/version={time.time_ns()}"
        merged = merge(read_parts(spark, path, schema, touched), stored).select(*schema.fieldNames())
        # Small parts share a task, large ones are split.
        (merged.withColumn("part", part).hint("rebalance", F.col("part"))
         .write.mode("errorifexists").partitionBy("part").parquet(version))
        number = int(version.rpartition("=")[2])
        (spark.createDataFrame([(p, number) for p in touched], _COMMITS).coalesce(1)
         .write.mode("append").parquet(f"{path}/commits"))
    return read_parts(spark, path, schema)
