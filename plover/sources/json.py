"""JSON sources: one object per line, or objects written back to back."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from plover.functions.profiles import json_objects
from plover.session import ship_package


def read_json(spark: SparkSession, path: str, schema: str | None = None,
              layout: str = "lines") -> DataFrame:
    """Read JSON files into a table.

    ``layout="lines"`` expects one object per line (Spark's JSON reader).
    ``layout="concatenated"`` accepts files of objects written back to back,
    pretty-printed over several lines: each file is read whole, split into
    its top-level objects, and every object becomes a row. Invalid files
    give no rows. Without ``schema`` the schema is inferred from the objects.
    """
    if layout == "lines":
        reader = spark.read.schema(schema) if schema else spark.read
        return reader.json(path)
    if layout != "concatenated":
        raise ValueError(f"unknown layout {layout!r}")
    ship_package(spark)
    objects = (spark.read.text(path, wholetext=True)
               .select(F.explode(json_objects(F.col("value"))).alias("obj")))
    if schema is None:
        schema = spark.read.json(objects.rdd.map(lambda r: r.obj)).schema
    return objects.select(F.from_json("obj", schema).alias("r")).select("r.*")


def parse_json_lines(lines: DataFrame, column: str = "value") -> DataFrame:
    """Each text line with its parse: ``raw``, ``parsed`` (VARIANT, null when
    the line is not one complete JSON object) and ``is_valid``."""
    ship_package(lines.sparkSession)
    objs = json_objects(F.col(column))
    valid = F.coalesce(F.size(objs) == 1, F.lit(False))
    return lines.select(F.col(column).alias("raw"),
                        F.when(valid, F.try_parse_json(F.col(column))).alias("parsed"),
                        valid.alias("is_valid"))
