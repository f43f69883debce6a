"""File sinks: plain text and Parquet tables."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Written in place of a null field so that fields stay aligned in a line.
NULL_MARKER = "\\N"


def write_text_lines(df: DataFrame, column: str, path: str) -> None:
    """Write one line per row as UTF-8 text, one file per non-empty partition.

    Refuses to write into an existing folder, so runs never mix their files.
    """
    df.select(F.col(column).alias("value")).write.mode("errorifexists").text(path)


def write_delimited(df: DataFrame, columns: Sequence[str], path: str, sep: str = " ",
                    null_marker: str = NULL_MARKER) -> None:
    """Write rows as ``sep``-joined text lines; nulls become ``null_marker``
    (``concat_ws`` would silently drop them and shift later fields)."""
    fields = [F.coalesce(F.col(c).cast("string"), F.lit(null_marker)) for c in columns]
    write_text_lines(df.select(F.concat_ws(sep, *fields).alias("line")), "line", path)


def write_table(df: DataFrame, path: str, mode: str = "errorifexists",
                partition_by: Sequence[str] | None = None) -> None:
    """Write ``df`` as a Parquet table."""
    writer = df.write.mode(mode)
    if partition_by:
        writer = writer.partitionBy(*partition_by)
    writer.parquet(path)
