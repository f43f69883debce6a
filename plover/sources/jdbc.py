"""JDBC sources: parallel reads of a key range."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


def read_jdbc_range(spark: SparkSession, url: str, table: str, column: str, lower: int, upper: int,
                    partitions: int, properties: dict | None = None,
                    columns: Sequence[str] | None = None) -> DataFrame:
    """Rows with ``lower <= column <= upper``, read in ``partitions`` parallel slices.

    Spark's JDBC bounds only decide the slice boundaries (the first and last
    slices are open-ended), so the range is also applied as a filter; it is
    pushed into every slice's SQL, and the database returns only rows in range.
    """
    df = spark.read.jdbc(url, table, column=column, lowerBound=lower, upperBound=upper + 1,
                         numPartitions=partitions, properties=dict(properties or {}))
    df = df.where(F.col(column).between(lower, upper))
    return df.select(*columns) if columns else df
