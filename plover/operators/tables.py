"""Named columns, record types and SQL views."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import types as T


def name_columns(df: DataFrame, names: Sequence[str]) -> DataFrame:
    """Give positional fields names, in order; the count must match."""
    if len(names) != len(df.columns):
        raise ValueError(f"{len(names)} names given for {len(df.columns)} fields")
    return df.toDF(*names)


def conform(df: DataFrame, schema: T.StructType | str) -> DataFrame:
    """Bind a table to a record type by column name.

    Names and types are checked before any data is read: a missing column or
    one of another type is an error, not a silent null or a lossy cast.
    Extra columns are dropped and the result has the record's column order.
    """
    if isinstance(schema, str):
        schema = T.DataType.fromDDL(schema)
    have = {f.name: f.dataType for f in df.schema.fields}
    problems = []
    for f in schema.fields:
        if f.name not in have:
            problems.append(f"missing column {f.name}")
        elif have[f.name] != f.dataType:
            problems.append(f"column {f.name} is {have[f.name].simpleString()}, "
                            f"expected {f.dataType.simpleString()}")
    if problems:
        raise ValueError("; ".join(problems))
    return df.select(*[f.name for f in schema.fields])


def select_by_position(df: DataFrame, *positions: int) -> DataFrame:
    """Read fields by their 0-based position in the record."""
    return df.select(*[df.columns[i] for i in positions])


def sql_over_view(spark: SparkSession, df: DataFrame, view: str, query: str,
                  args: dict | None = None) -> DataFrame:
    """Register ``df`` as a session view and answer ``query`` through SQL.

    Values can be bound as named parameters (``:name``) via ``args``.
    """
    df.createOrReplaceTempView(view)
    return spark.sql(query, args=args or None)


def global_view(df: DataFrame, view: str) -> str:
    """Register ``df`` as an application-wide view; returns its qualified name.

    Every session of the application can read it as ``global_temp.<view>``.
    """
    df.createOrReplaceGlobalTempView(view)
    return f"global_temp.{view}"
