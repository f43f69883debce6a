"""Plain-text sources: one row per line."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession


def read_text(spark: SparkSession, path: str, min_partitions: int | None = None,
              line_sep: str | None = None) -> DataFrame:
    """Read text files under ``path`` as one ``value`` row per line.

    Lines keep their text exactly (tabs, leading and trailing spaces, empty
    lines); only the line terminator is removed. With ``min_partitions`` the
    rows are spread over at least that many partitions. Lines end at LF, CR or
    both, or only at ``line_sep`` where it is given.
    """
    df = spark.read.text(path, lineSep=line_sep)
    if min_partitions and df.rdd.getNumPartitions() < min_partitions:
        df = df.repartition(min_partitions)
    return df
