"""Repeatable sampling.

``DataFrame.sample`` draws from a per-partition random stream, so the same
seed gives different rows when the input is split differently. Here each
row's draw comes from a hash of the seed and the row's identifying columns:
the result depends only on the seed and the data, never on partitioning, and
identical rows (same identifying columns) draw the same outcome.
"""

from __future__ import annotations

import math
from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

_TWO_53 = float(2 ** 53)


def uniform_hash(seed: int, cols: Sequence[str | Column], salt: str = "") -> Column:
    """A value in [0, 1) that is a fixed function of (seed, salt, cols)."""
    parts = [F.lit(int(seed)), F.lit(salt)] + [F.col(c) if isinstance(c, str) else c for c in cols]
    h = F.xxhash64(*parts)
    return F.pmod(h, F.lit(2 ** 53)).cast("double") / F.lit(_TWO_53)


def poisson_thresholds(mean: float, tail: float = 1e-15) -> list[float]:
    """Cumulative Poisson probabilities P(K <= j) for j = 0, 1, ... until the
    remaining tail is below ``tail``."""
    out, p, cdf, j = [], math.exp(-mean), 0.0, 0
    while True:
        cdf += p
        out.append(cdf)
        if 1.0 - cdf < tail or j > 1000:
            break
        j += 1
        p *= mean / j
    return out


def sample_rows(df: DataFrame, fraction: float, with_replacement: bool = False, seed: int = 0,
                id_cols: Sequence[str] | None = None) -> DataFrame:
    """Sample rows, repeatably when ``id_cols`` is given.

    Without replacement each row is kept with probability ``fraction``. With
    replacement each row appears k times, k drawn from a Poisson distribution
    with mean ``fraction`` (so ``fraction`` may exceed 1). Without ``id_cols``
    Spark's own sampler is used, which is faster but tied to the layout.
    """
    if not id_cols:
        return df.sample(with_replacement, float(fraction), seed)
    u = uniform_hash(seed, id_cols)
    if not with_replacement:
        return df.where(u < F.lit(float(fraction)))
    cdf = F.array(*[F.lit(float(c)) for c in poisson_thresholds(float(fraction))])
    copies = F.size(F.filter(cdf, lambda t: t <= u))
    return (df.withColumn("_k", copies).where(F.col("_k") > 0)
            .withColumn("_copy", F.explode(F.sequence(F.lit(1), F.col("_k"))))
            .drop("_k", "_copy"))
