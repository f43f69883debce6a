"""Parquet table access: one folder or file per table under a root path."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

# Column types of the project's own tables, so readers can bind them without
# sampling files, and so streaming sources (which require a schema) can use them.
TABLE_SCHEMAS = {
    "agent_log": "file_name string, line_no bigint, arrived_at timestamp, line string",
    "profile_lines": "line_id bigint, received_at timestamp, body string",
    "students": "id bigint, name string, age int, sex string, enrolled_at timestamp",
    "student_inserts": ("batch_id bigint, seq int, name string, age int, sex string, "
                        "requested_at timestamp"),
    "exam_scores": "student_id bigint, subject string, score int, taken_at timestamp",
    "ad_catalog": ("ad_id string, advertiser string, category string, label string, "
                   "daily_budget double, created_at timestamp"),
    "text_lines": "file_name string, line_no bigint, line string",
}


def table_path(root: str, name: str) -> str:
    return f"{root.rstrip('/')}/{name}.parquet"


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read table ``name`` stored as ``<root>/<name>.parquet``.

    Only the columns and rows a query uses are read: Catalyst prunes the
    Parquet columns and pushes filters into the scan.
    """
    return spark.read.parquet(table_path(root, name))
