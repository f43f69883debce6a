"""Caller-supplied per-partition functions.

``map_partitions`` runs a Python function once per partition over Arrow
batches: the function is set up once per partition (not per row or batch),
then fed pandas frames as they stream in.
"""

from __future__ import annotations

from collections.abc import Callable, Iterator

import pandas as pd
from pyspark.sql import DataFrame

from plover.session import ship_package


def map_partitions(df: DataFrame, make_fn: Callable[[], Callable[[pd.DataFrame], pd.DataFrame]],
                   schema: str) -> DataFrame:
    """Apply ``make_fn()`` to every partition.

    ``make_fn`` is called once in each task to build the per-partition
    function (open a connection, load a model, reset counters); that function
    is then applied to each Arrow batch of the partition in turn.
    """
    ship_package(df.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        fn = make_fn()
        for batch in batches:
            yield fn(batch)

    return df.mapInPandas(run, schema)
