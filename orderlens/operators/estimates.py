"""Approximate aggregates that stay mergeable at any scale: sketches instead of exact state.

``approx_count_distinct`` is HyperLogLog++ and ``percentile_approx`` a mergeable quantile summary;
both combine map-side, so a hot seller's rows never meet in one task.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F


def distinct_per_group(df: DataFrame, group: str, value: str, rsd: float = 0.01) -> DataFrame:
    """Estimated number of distinct non-null ``value`` per ``group`` (relative std. error rsd)."""
    return df.groupBy(group).agg(F.approx_count_distinct(value, rsd).alias("estimate"))


def quantiles(df: DataFrame, value: str, probabilities: Sequence[float],
              accuracy: int = 10_000) -> DataFrame:
    """One row per probability: a value of the column whose rank is within N/accuracy of it."""
    probs = [float(p) for p in probabilities]
    summary = df.agg(F.percentile_approx(value, probs, accuracy).alias("_v"))
    pairs = F.arrays_zip(F.array(*[F.lit(p) for p in probs]).alias("quantile"),
                         F.col("_v").alias("value"))
    return summary.select(F.inline(pairs))


def top_groups(df: DataFrame, group: str, k: int = 10) -> DataFrame:
    """The ``k`` groups with the most rows and their counts.

    The per-group counts are exact partial aggregates; only the top-k selection is global, and it
    keeps k rows per task.
    """
    counts = df.groupBy(group).agg(F.count(F.lit(1)).alias("n"))
    return counts.orderBy(F.col("n").desc(), F.col(group).asc()).limit(k)
