"""Row-wise operators: projection, keyed values, unnesting and filtering.

Each takes and returns a DataFrame and chains with ``DataFrame.transform``.
Callers pass Column expressions, so the work stays in generated JVM code.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F


def project(df: DataFrame, *exprs: Column | str) -> DataFrame:
    """One output row per input row (``map``)."""
    return df.select(*exprs)


def project_with_params(df: DataFrame, build, **params) -> DataFrame:
    """Projection that uses values supplied by the caller.

    ``build(**literals)`` receives each parameter as a literal Column and
    returns the output columns; the values are folded into the plan as
    constants instead of being shipped inside a closure.
    """
    literals = {name: F.lit(value) for name, value in params.items()}
    out = build(**literals)
    if isinstance(out, Mapping):
        return df.withColumns(dict(out))
    return df.select(*out)


def key_by(df: DataFrame, keys: Mapping[str, Column]) -> DataFrame:
    """Derive key columns (or restructure a composite key) from each row."""
    return df.withColumns(dict(keys))


def map_values(df: DataFrame, value: str, expr: Column) -> DataFrame:
    """Replace the value column and keep every key column unchanged."""
    return df.withColumn(value, expr)


def flat_map(df: DataFrame, array_col: str | Column, out: str = "value",
             position: str | None = None, keep: list[str] | None = None) -> DataFrame:
    """Unnest exactly one level: one row per array element.

    A null or empty array gives no row. With ``position``, the element's
    1-based place is returned too.
    """
    col = F.col(array_col) if isinstance(array_col, str) else array_col
    keep = list(keep or [])
    if position:
        return (df.select(*keep, F.posexplode(col).alias("_pos", out))
                .withColumn(position, (F.col("_pos") + 1).cast("int"))
                .select(*keep, position, out))
    return df.select(*keep, F.explode(col).alias(out))


def filter_rows(df: DataFrame, condition: Column) -> DataFrame:
    """Keep the rows where ``condition`` is true (null counts as false)."""
    return df.where(condition)
