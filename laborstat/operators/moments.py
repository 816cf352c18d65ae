"""Per-group value moments: the rollup every summary is finished from.

``value_moments`` reduces observation rows to one row per group with the row
count, the count, exact sum and exact sum of squares of non-NULL values, and
the extremes.  Spark computes it with a partial aggregate before the shuffle,
so a series that holds a third of all rows costs one partial row per task,
not a third of the shuffle.  ``merge_moments`` combines such rows along
coarser keys (for example from series-years to industries), and the
``numbers`` helpers finish means, variances and deviations exactly.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

MOMENT_COLUMNS = ("rows", "n", "total", "total_sq", "low", "high")


def value_moments(df: DataFrame, keys: Sequence[str], value: str = "value") -> DataFrame:
    """Row count and moments of ``value`` per ``keys``."""
    v = F.col(value)
    return df.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("rows"),
        F.count(v).alias("n"),
        F.sum(v).alias("total"),
        F.sum(v * v).alias("total_sq"),
        F.min(v).alias("low"),
        F.max(v).alias("high"),
    )


def merge_moments(df: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Combine moment rows along coarser ``keys``."""
    return df.groupBy(*keys).agg(
        F.sum("rows").alias("rows"),
        F.sum("n").alias("n"),
        F.sum("total").alias("total"),
        F.sum("total_sq").alias("total_sq"),
        F.min("low").alias("low"),
        F.max("high").alias("high"),
    )
