"""Reusable DataFrame steps shared by the plans."""

from laborstat.operators.broadcast import broadcast_if_small, fits_broadcast
from laborstat.operators.labels import (
    LABEL_COLUMNS,
    distinct_series,
    label_observations,
    labeled_series,
    narrowed_to,
    normalized_observations,
)
from laborstat.operators.moments import MOMENT_COLUMNS, merge_moments, value_moments
from laborstat.operators.tables import (
    add_columns,
    conform,
    create_table,
    fit_length,
    insert_rows,
    read_stored,
    store_table,
)
from laborstat.operators.vintages import (
    current_months,
    current_value,
    latest_by_key,
    merge_latest,
    monthly_deliveries,
)

__all__ = [
    "broadcast_if_small", "fits_broadcast", "LABEL_COLUMNS",
    "distinct_series", "label_observations", "labeled_series", "narrowed_to",
    "normalized_observations",
    "MOMENT_COLUMNS", "merge_moments", "value_moments", "add_columns", "conform",
    "create_table", "fit_length", "insert_rows", "read_stored", "store_table", "latest_by_key",
    "merge_latest", "current_months", "current_value", "monthly_deliveries",
]
