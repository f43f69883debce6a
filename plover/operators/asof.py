"""As-of joins: attach to each event the version of a record that held at its time."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from plover.operators.joins import broadcast_lookup
from plover.session import materialize

HOUR_US = 3600 * 1_000_000


def asof_join(events: DataFrame, versions: DataFrame, keys: Sequence[str], event_time: str, version_time: str,
              values: Sequence[str], bucket_us: int = HOUR_US) -> DataFrame:
    """Add ``values`` of the latest version that starts at or before each event.

    All event rows stay, repeats included; those without a version get nulls. A key
    has at most one version per instant. Null keys match nothing.

    Events and versions are merged in time order, where the last version seen is the
    one that holds. One key may have a third of all events, so this is done for each
    key and stretch of time alone. Events before the first version of their stretch
    then get the last version of an earlier one, found among one row per key and
    stretch.
    """
    def bucket(time: str):
        return F.floor(F.unix_micros(time) / F.lit(bucket_us)).alias("_bucket")

    known = versions.dropna(subset=list(keys)).select(*keys, bucket(version_time), F.col(version_time).alias("_at"), F.struct(*values).alias("_version"))
    own = events.select(F.struct(*events.columns).alias("_event"), *keys, bucket(event_time), F.col(event_time).alias("_at"))
    both = own.withColumn("_version", F.lit(None).cast(known.schema["_version"].dataType)).unionByName(
        known.withColumn("_event", F.lit(None).cast(own.schema["_event"].dataType)))
    # A version holds from its own instant on, so it comes before events of that instant.
    in_time = Window.partitionBy(*keys, "_bucket").orderBy("_at", F.col("_event").isNotNull())
    seen = F.last("_version", ignorenulls=True).over(in_time.rowsBetween(Window.unboundedPreceding, 0))
    placed = materialize(both.withColumn("_version", seen).where("_event is not null").drop("_at"), "asof-events")

    late = placed.where("_version is null").select(*keys, "_bucket").distinct()
    last = known.groupBy(*keys, "_bucket").agg(F.max_by("_version", "_at").alias("_version"))
    earlier = (Window.partitionBy(*keys).orderBy("_bucket", F.col("_version").isNotNull())
               .rowsBetween(Window.unboundedPreceding, 0))
    carried = (last.unionByName(late.withColumn("_version", F.lit(None).cast(last.schema["_version"].dataType)))
               .withColumn("_carried", F.last("_version", ignorenulls=True).over(earlier))
               .where("_version is null and _carried is not null").select(*keys, "_bucket", "_carried"))
    found = broadcast_lookup(placed, materialize(carried, "asof-carried"), [*keys, "_bucket"], "left")
    version = F.coalesce(F.col("_version"), F.col("_carried"))
    return found.select("_event.*", *[version[v].alias(v) for v in values])
