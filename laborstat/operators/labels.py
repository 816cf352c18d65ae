"""The labelled series dimension and observation labelling.

The catalogue (``series``) names each series' industry, supersector, data
type and seasonal code; four lookups give their texts.  Labels are resolved on
the catalogue side, which is far smaller than the observations, and filters on
label text are applied there too.  Observations then meet the (usually
filtered, usually small) dimension once.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from laborstat.functions import is_annual, is_not_annual, norm_key
from laborstat.operators.broadcast import broadcast_if_small, fits_broadcast

# Columns of the labelled dimension, in output order.
LABEL_COLUMNS = (
    "series_title", "industry_code", "industry_name", "supersector_code",
    "supersector_name", "data_type_code", "data_type_text", "seasonal", "seasonal_text",
)


def distinct_series(series: DataFrame) -> DataFrame:
    """Catalogue rows with exact duplicates counted once and the id trimmed and upper-cased."""
    return series.distinct().withColumn("series_id", norm_key("series_id"))


def labeled_series(series: DataFrame, industries: DataFrame, supersectors: DataFrame,
                   data_types: DataFrame, seasonals: DataFrame) -> DataFrame:
    """One row per distinct catalogue row with its four label texts.

    Lookups are left-joined on their codes, so a missing code gives a NULL
    text.  The lookups are files whose size Catalyst knows, so it broadcasts
    them while they are small and shuffles them when they are not.
    """
    ind = industries.select("industry_code", "industry_name")
    sup = supersectors.select("supersector_code", "supersector_name")
    dt = data_types.select("data_type_code", "data_type_text")
    sea = seasonals.select(norm_key("seasonal_code").alias("seasonal_key"), "seasonal_text")
    return (distinct_series(series)
            .withColumn("seasonal_key", norm_key("seasonal"))
            .join(ind, "industry_code", "left")
            .join(sup, "supersector_code", "left")
            .join(dt, "data_type_code", "left")
            .join(sea, "seasonal_key", "left")
            .select("series_id", *LABEL_COLUMNS))


def normalized_observations(observations: DataFrame, first_year: int | None = None,
                            last_year: int | None = None, periods: str = "all") -> DataFrame:
    """Observations with ids and periods trimmed and upper-cased.

    ``first_year``/``last_year`` bound the year (inclusive); they are plain
    comparisons on the stored column, so they reach the Parquet scan.
    ``periods`` is ``"all"``, ``"months"`` (any non-NULL period but the
    annual average) or ``"annual"``.
    """
    obs = observations
    if first_year is not None:
        obs = obs.where(F.col("year") >= first_year)
    if last_year is not None:
        obs = obs.where(F.col("year") <= last_year)
    if periods == "months":
        obs = obs.where(is_not_annual("period"))
    elif periods == "annual":
        obs = obs.where(is_annual("period"))
    elif periods != "all":
        raise ValueError(f"periods must be all, months or annual, not {periods!r}")
    return (obs.withColumn("series_id", norm_key("series_id"))
            .withColumn("period", norm_key("period")))


def narrowed_to(observations: DataFrame, dimension: DataFrame) -> DataFrame:
    """Observations cut to ``dimension``'s series when that is cheap.

    When the selected ids are proven few, whatever the size of the catalogue
    they come from, a broadcast semi join drops the other series where the
    rows are read.  Otherwise the rows are returned as they are: shuffling
    every raw row to filter it would move the hot series through one
    partition, so the caller aggregates first and its later join with the
    dimension, on aggregated rows, does the cut.  Use it only where such a
    join follows.
    """
    ids = dimension.select("series_id").distinct()
    if fits_broadcast(ids):
        return observations.join(F.broadcast(ids), "series_id", "left_semi")
    return observations


def label_observations(observations: DataFrame, labels: DataFrame) -> DataFrame:
    """Every observation row with its catalogue entry and label texts.

    Unmatched observations keep NULL labels.  The fact side is joined once;
    the dimension is broadcast when proven small, otherwise the planner
    shuffles both sides and adaptive execution splits the hot series.
    """
    obs = normalized_observations(observations)
    return (obs.join(broadcast_if_small(labels), "series_id", "left")
            .select("series_id", "year", "period", "value", "loaded_at", *LABEL_COLUMNS))
