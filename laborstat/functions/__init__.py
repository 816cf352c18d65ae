"""Column expressions used by the operators and plans."""

from laborstat.functions.dates import (
    ANNUAL_PERIOD,
    is_annual,
    is_month,
    is_not_annual,
    month_end,
    month_number,
    months_present,
    period_month_end,
    year_month,
)
from laborstat.functions.numbers import (
    decimal_ratio,
    double_mean,
    double_ratio,
    exact_mean,
    round_double,
    round_to,
    rounded_mean,
    sample_stddev,
    sample_variance,
)
from laborstat.functions.parsing import address_parts, series_id_parts, title_parts
from laborstat.functions.text import (
    blank_to_null,
    concat_text,
    label_is,
    mentions,
    norm_key,
    text_length,
)

__all__ = [
    "ANNUAL_PERIOD", "is_annual", "is_month", "is_not_annual", "month_end", "month_number",
    "months_present", "period_month_end", "year_month", "decimal_ratio", "double_mean",
    "double_ratio", "exact_mean", "round_double", "round_to", "rounded_mean", "sample_stddev",
    "sample_variance", "address_parts", "series_id_parts", "title_parts", "blank_to_null",
    "concat_text", "label_is", "mentions", "norm_key", "text_length",
]
