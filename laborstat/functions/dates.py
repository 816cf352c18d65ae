"""Period and date expressions.

Periods are ``M01``..``M12`` for months and ``M13`` for the annual average.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from laborstat.functions.text import ColumnOrName, _col, norm_key

# Period code of the annual-average row.
ANNUAL_PERIOD = "M13"
# The monthly period codes, M01 to M12.
MONTH_PERIODS = tuple(f"M{m:02d}" for m in range(1, 13))


def is_annual(period: ColumnOrName) -> Column:
    """True for the annual-average period, in any case and spacing."""
    return norm_key(period) == F.lit(ANNUAL_PERIOD)


def is_month(period: ColumnOrName) -> Column:
    """True for the monthly periods M01..M12, in any case and spacing."""
    return norm_key(period).isin(*MONTH_PERIODS)


def is_not_annual(period: ColumnOrName) -> Column:
    """True for any non-NULL period other than the annual average."""
    return _col(period).isNotNull() & ~is_annual(period)


def month_number(period: ColumnOrName) -> Column:
    """Month 1..12 of a monthly period, NULL for anything else."""
    return F.when(is_month(period), F.substring(norm_key(period), 2, 2).cast("int"))


def month_end(year: ColumnOrName, month: ColumnOrName) -> Column:
    """Last calendar day of ``month`` in ``year``; leap years included.

    NULL when either part is NULL or out of range, instead of an error.
    """
    y, m = _col(year), _col(month)
    valid = y.between(1, 9999) & m.between(1, 12)
    return F.when(valid, F.last_day(F.make_date(y, m, F.lit(1))))


def period_month_end(year: ColumnOrName, period: ColumnOrName) -> Column:
    """Month-end date of a year and a monthly period; NULL for M13 and other text."""
    return month_end(year, month_number(period))


def months_present(period: ColumnOrName) -> Column:
    """Aggregate: number of distinct months M01..M12 among a group's periods.

    Each month sets one bit of a 12-bit mask, so the count is a plain
    aggregate combined on the map side, not a distinct count with its own
    shuffle.  0 when the group has no monthly period.
    """
    mask = F.bit_or(F.pow(F.lit(2), month_number(period)).cast("int"))
    return F.coalesce(F.bit_count(mask), F.lit(0)).cast("bigint")


def year_month(year: ColumnOrName, period: ColumnOrName) -> Column:
    """``year * 100 + month`` for a monthly period, NULL otherwise."""
    return _col(year) * 100 + month_number(period)
