"""Latest-vintage selection and the current-values merge.

Every release may deliver a key again with a revised value.  The current
value of a key is the row with the greatest ``loaded_at``; among rows of the
same instant the larger value wins and a NULL value loses.  The choice is an
aggregate (the maximum of an ordered struct).
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from laborstat.functions import is_month, month_number
from laborstat.operators.labels import normalized_observations


def latest_by_key(df: DataFrame, keys: Sequence[str], order: Sequence[str],
                  payload: Sequence[str] = ()) -> DataFrame:
    """One row per ``keys``: the row greatest in ``order`` (NULLs lowest).

    ``payload`` columns ride along from the chosen row and break remaining
    ties by their own order.
    """
    fields = [*order, *[c for c in payload if c not in order]]
    best = F.max(F.struct(*[F.col(c) for c in fields])).alias("_best")
    return (df.groupBy(*keys).agg(best)
            .select(*keys, *[F.col(f"_best.{c}").alias(c) for c in fields]))


OBSERVATION_KEY = ("series_id", "year", "period")


def merge_latest(current: DataFrame, updates: DataFrame,
                 keys: Sequence[str] = OBSERVATION_KEY, ordered: bool = False) -> DataFrame:
    """Merge ``updates`` into a current-values table keyed by ``keys``.

    A key's row is replaced when an update is newer (or equally new with a
    larger value); new keys are inserted.  Both inputs share a schema.

    Few deliveries repeat a key, so combining them before the shuffle would
    sort every row for little.  The rows are dealt out first, by the leading
    keys only: neighbours in a delivery stay together and pack well.  Each
    partition of the result lies in order of ``keys``, as choosing the rows
    sorts them anyway.  With ``ordered`` they are dealt out by ranges, so the
    order also holds from partition to partition.
    """
    columns = current.columns
    rows = current.unionByName(updates)
    merged = latest_by_key(rows.repartitionByRange(*keys) if ordered else rows.repartition(*keys[:2]), keys,
                           order=("loaded_at", "value"),
                           payload=[c for c in columns if c not in keys])
    return merged.sortWithinPartitions(*keys).select(*columns)


def current_value(condition: Column | None = None) -> Column:
    """Aggregate: the current value of a group's rows, or of those that meet ``condition``.

    It is the value of the row that ``latest_by_key`` would choose, so several
    series of one group can be put side by side in a single aggregate.
    """
    delivery = F.struct("loaded_at", "value")
    return F.max(delivery if condition is None else F.when(condition, delivery))["value"]


def monthly_deliveries(observations: DataFrame, id_pattern: str | None = None) -> DataFrame:
    """Monthly rows with their ``month`` as a number, of the series whose ids match a pattern."""
    rows = (normalized_observations(observations.where(is_month("period")))
            .withColumn("month", month_number("period")))
    return rows if id_pattern is None else rows.where(F.col("series_id").rlike(id_pattern))


def current_months(observations: DataFrame, id_pattern: str | None = None) -> DataFrame:
    """Current value of every series and month that has one.

    ``month_index`` numbers the calendar months, so months a year apart differ by 12.
    """
    return (monthly_deliveries(observations, id_pattern)
            .repartition("series_id", "year", "month")
            .groupBy("series_id", "year", "month").agg(current_value().alias("value"))
            .where(F.col("value").isNotNull())
            .withColumn("month_index", F.col("year") * 12 + F.col("month") - 1))
