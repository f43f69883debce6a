"""In-memory sources: a list of rows or an integer range over contiguous slices."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def from_values(spark: SparkSession, rows: Sequence, schema: str) -> DataFrame:
    """A small table from rows held by the caller (tests, lookup lists)."""
    return spark.createDataFrame(list(rows), schema)


def from_range(spark: SparkSession, lo: int, hi: int, slices: int | None = None,
               inclusive: bool = True, name: str = "v") -> DataFrame:
    """Integers lo..hi (inclusive by default) over ``slices`` contiguous slices,
    generated on the executors."""
    end = hi + 1 if inclusive else hi
    df = spark.range(lo, end, 1, slices) if slices else spark.range(lo, end)
    return df.select(F.col("id").alias(name))
