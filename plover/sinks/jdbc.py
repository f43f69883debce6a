"""JDBC sinks: parallel, batched appends."""

from __future__ import annotations

from pyspark.sql import DataFrame


def write_jdbc(df: DataFrame, url: str, table: str, properties: dict | None = None,
               batch_size: int = 1000, partitions: int | None = None, mode: str = "append") -> None:
    """Append ``df`` to a database table from parallel tasks.

    Each task opens one connection, inserts its partition in batches of
    ``batch_size`` rows and commits once, so a failed task leaves none of its
    rows behind and its retry starts clean. ``partitions`` caps the number
    of concurrent connections. Columns the table generates (an identity id)
    are simply left out of ``df``.
    """
    writer = df.write.option("batchsize", batch_size)
    if partitions:
        writer = writer.option("numPartitions", partitions)
    writer.jdbc(url, table, mode=mode, properties=dict(properties or {}))


def append_students(inserts: DataFrame, url: str, table: str, properties: dict | None = None,
                    partitions: int | None = None) -> None:
    """Append pending student rows (name, age, sex) and let the table assign ids."""
    write_jdbc(inserts.select("name", "age", "sex"), url, table, properties, partitions=partitions)
