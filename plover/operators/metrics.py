"""Side metrics gathered while another action runs.

An ``Observation`` attaches named aggregates to a DataFrame; they are computed
in the same pass as whatever action consumes the frame (a write, a count) and
merged from successful task attempts only, so a retried or speculative task
is not counted twice. Values are read on the driver after the action.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Observation
from pyspark.sql import functions as F


def observe(df: DataFrame, name: str, **metrics: Column) -> tuple[DataFrame, Observation]:
    """Attach aggregates to ``df``; read them with ``observation.get`` after an action."""
    obs = Observation(name)
    return df.observe(obs, *[expr.alias(k) for k, expr in metrics.items()]), obs


def accumulate_sum(df: DataFrame, value: str, out: str = "total") -> DataFrame:
    """Global 64-bit total, as a one-row DataFrame."""
    return df.agg(F.coalesce(F.sum(F.col(value).cast("bigint")), F.lit(0).cast("bigint")).alias(out))


def accumulate_matches(df: DataFrame, value: str, predicate: Column) -> DataFrame:
    """The rows whose ``value`` satisfies ``predicate``, duplicates kept."""
    return df.where(predicate)
