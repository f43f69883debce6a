"""Positional parsing of delimited text lines."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def _literal_pattern(sep: str) -> str:
    # ``split`` takes a regular expression; quote the separator literally.
    return "\\Q" + sep.replace("\\E", "\\E\\\\E\\Q") + "\\E"


def parse_delimited(df: DataFrame, fields: Sequence[str], sep: str = " ", column: str = "value",
                    on_malformed: str = "error", keep: Sequence[str] = ()) -> DataFrame:
    """Split ``column`` at every ``sep`` and name the first ``len(fields)`` fields.

    Trailing separators are removed first; adjacent separators give empty
    fields. A line with fewer fields is malformed: ``on_malformed="error"``
    fails the job on it, ``"drop"`` leaves it out, ``"null"`` keeps it with
    null fields. Extra fields are ignored.
    """
    trimmed = F.regexp_replace(F.col(column), "(" + _literal_pattern(sep) + ")+\\z", "")
    out = df.withColumn("_parts", F.split(trimmed, _literal_pattern(sep), -1))
    ok = F.size("_parts") >= len(fields)
    if on_malformed == "error":
        ok = F.when(ok, F.lit(True)).otherwise(
            F.raise_error(F.concat(F.lit("malformed line: "), F.col(column))))
    elif on_malformed == "drop":
        out = out.where(ok)
    elif on_malformed != "null":
        raise ValueError(f"unknown on_malformed mode {on_malformed!r}")
    return out.select(*keep, *[F.when(ok, F.get(F.col("_parts"), i)).alias(name)
                               for i, name in enumerate(fields)])
