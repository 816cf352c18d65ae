"""Numeric expressions: exact means, variances from moments, rounding, ratios.

Values are ``decimal(18,3)``.  Sums of decimals are exact in Spark, so means
and variances are finished from exact sums and counts.  Rounding to a number
of places is half away from zero, which is what Spark's decimal ``round`` and
decimal casts do.
"""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from laborstat.functions.text import ColumnOrName, _col

# Output type of rounded two-place figures.
MONEY = "decimal(18,2)"


def round_to(c: ColumnOrName, places: int = 2, type_: str = MONEY) -> Column:
    """Round a decimal half away from zero and give it the output type."""
    return F.round(_col(c), places).cast(type_)


def round_double(c: ColumnOrName, places: int = 2, type_: str = MONEY) -> Column:
    """Round a double half away from zero.

    The double is first fixed to seven places, which absorbs binary noise
    such as ``0.00499999999`` standing for ``0.005``, then rounded.
    """
    return F.round(_col(c).cast("decimal(28,7)"), places).cast(type_)


def exact_mean(total: ColumnOrName, n: ColumnOrName) -> Column:
    """Decimal mean ``total / n``, NULL when ``n`` is 0.

    The operands are narrowed so that Spark keeps at least 17 places in the
    quotient: a later rounding to two places is then exact.
    """
    return F.try_divide(_col(total).cast("decimal(24,3)"), _col(n).cast("decimal(14,0)"))


def rounded_mean(total: ColumnOrName, n: ColumnOrName, places: int = 2) -> Column:
    """Mean rounded to ``places`` places, half away from zero."""
    return round_to(exact_mean(total, n), places)


def double_mean(total: ColumnOrName, n: ColumnOrName) -> Column:
    """Unrounded mean as a double, NULL when ``n`` is 0."""
    return F.try_divide(_col(total).cast("double"), _col(n).cast("double"))


def sample_variance(total: ColumnOrName, total_sq: ColumnOrName, n: ColumnOrName) -> Column:
    """Sample variance from count, sum and sum of squares; NULL below two values.

    ``n * sum(x^2) - sum(x)^2`` is formed exactly in decimals, so there is no
    cancellation; only the final division is in floating point.
    """
    n_ = _col(n)
    numerator = n_.cast("decimal(20,0)") * _col(total_sq) - _col(total) * _col(total)
    return F.when(n_ > 1, numerator.cast("double") / (n_.cast("double") * (n_ - 1).cast("double")))


def sample_stddev(total: ColumnOrName, total_sq: ColumnOrName, n: ColumnOrName) -> Column:
    """Sample standard deviation from count, sum and sum of squares."""
    return F.sqrt(sample_variance(total, total_sq, n))


def decimal_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Exact decimal quotient of two two-place decimals; NULL for a zero divisor."""
    return F.try_divide(_col(numerator).cast("decimal(20,2)"),
                        _col(denominator).cast("decimal(20,2)"))


def double_ratio(numerator: ColumnOrName, denominator: ColumnOrName) -> Column:
    """Quotient as a double; NULL when the divisor is 0 or NULL."""
    den = _col(denominator).cast("double")
    return F.when(den != 0, _col(numerator).cast("double") / den)
