"""Broadcast a join side only after proving it is small.

A derived dimension (a filtered catalogue, say) has no reliable size
estimate before it runs, and on a large catalogue it may not fit in executor
memory.  ``broadcast_if_small`` counts at most ``max_rows + 1`` of its rows
and adds the broadcast hint only when the count stays within the bound.
Beyond it the join is left to the planner: a shuffle join, with adaptive
execution splitting skewed partitions.
"""

from __future__ import annotations

from weakref import WeakKeyDictionary

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

# Default bound on broadcast rows.  Dimension rows are a few hundred bytes, so
# this keeps a broadcast in the tens of megabytes.  A session can set its own
# bound with the MAX_ROWS_KEY setting.
DEFAULT_MAX_BROADCAST_ROWS = 200_000
MAX_ROWS_KEY = "laborstat.maxBroadcastRows"

# Outcomes of earlier checks, for as long as the DataFrame itself is in use: a
# dimension that several joins of one job use is counted once, and a later job,
# which reads its tables anew, counts again.
_checked: WeakKeyDictionary[DataFrame, dict[int, bool]] = WeakKeyDictionary()


def max_broadcast_rows(df: DataFrame) -> int:
    """The session's bound on broadcast rows."""
    return int(df.sparkSession.conf.get(MAX_ROWS_KEY, str(DEFAULT_MAX_BROADCAST_ROWS)))


def fits_broadcast(df: DataFrame, max_rows: int | None = None) -> bool:
    """True when ``df`` has at most ``max_rows`` rows (counted, with early stop).

    ``max_rows`` defaults to the session's bound.
    """
    if max_rows is None:
        max_rows = max_broadcast_rows(df)
    known = _checked.setdefault(df, {})
    if max_rows not in known:
        known[max_rows] = df.limit(max_rows + 1).count() <= max_rows
    return known[max_rows]


def broadcast_if_small(df: DataFrame, max_rows: int | None = None,
                       bound: DataFrame | None = None) -> DataFrame:
    """``df`` with a broadcast hint when it has at most ``max_rows`` rows.

    ``bound`` is a DataFrame with at least as many rows as ``df`` (``df`` is a
    filter, projection or distinct of it).  It is counted instead, so one
    check of a whole catalogue serves every dimension cut from it.
    """
    checked = df if bound is None else bound
    return F.broadcast(df) if fits_broadcast(checked, max_rows) else df
