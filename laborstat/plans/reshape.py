"""Splitting observations into monthly and annual tables, and dating them.

The monthly table holds every row whose period is not the annual average,
the annual table the annual-average rows; a row with a NULL period lands in
neither.  Both store ``value`` rounded to a whole number.  The monthly table
is then dated with the last day of each month.  Each job creates its typed
table in a fresh folder, inserts the rows and returns the stored table.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DateType,
    DecimalType,
    IntegerType,
    StringType,
    StructField,
    StructType,
)

from laborstat.functions import period_month_end
from laborstat.operators import normalized_observations, store_table
from laborstat.plans.common import OBS_CTE, load_observations
from laborstat.session import work_path

# Declared schema of the monthly and annual tables.
SPLIT_SCHEMA = StructType([
    StructField("series_id", StringType()),
    StructField("year", IntegerType()),
    StructField("period", StringType()),
    StructField("value", DecimalType(18, 0)),
    StructField("footnote_codes", StringType()),
])

# The monthly table once dated.
DATED_SCHEMA = StructType([*SPLIT_SCHEMA.fields, StructField("series_date", DateType())])

_SPLIT_COLUMNS = ("series_id", "year", "period", "value", "footnote_codes")


def split_monthly(observations: DataFrame, scale: int = 0) -> DataFrame:
    """Rows with a non-NULL period other than M13, ids and periods normalised.

    ``value`` becomes ``decimal(18,scale)``, rounded half away from zero; the
    stored tables keep whole numbers (``scale`` 0).
    """
    rows = normalized_observations(observations, periods="months")
    return rows.select(*_SPLIT_COLUMNS).withColumn(
        "value", F.col("value").cast(f"decimal(18,{scale})"))


def split_annual(observations: DataFrame, scale: int = 0) -> DataFrame:
    """Annual-average (M13, in any case) rows, shaped like ``split_monthly``."""
    rows = normalized_observations(observations, periods="annual")
    return rows.select(*_SPLIT_COLUMNS).withColumn(
        "value", F.col("value").cast(f"decimal(18,{scale})"))


def with_month_end(df: DataFrame) -> DataFrame:
    """Add ``series_date``, the last day of the row's month; NULL for non-monthly periods."""
    return df.withColumn("series_date", period_month_end("year", "period"))


def preview_monthly(observations: DataFrame, rows: int = 10) -> DataFrame:
    """Up to ``rows`` rows of the monthly table; which rows is unspecified."""
    return split_monthly(observations).limit(rows)


def run_split_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the monthly table, insert the monthly rows and return it."""
    return store_table(split_monthly(load_observations(spark, source_dir)),
                       work_path(spark, "monthly"), SPLIT_SCHEMA)


def run_split_annual(spark: SparkSession, source_dir: str) -> DataFrame:
    """Create the annual table, insert the annual rows and return it."""
    return store_table(split_annual(load_observations(spark, source_dir)),
                       work_path(spark, "annual"), SPLIT_SCHEMA)


def run_monthly_series_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the monthly table with month-end dates and return it."""
    monthly = split_monthly(load_observations(spark, source_dir))
    return store_table(with_month_end(monthly), work_path(spark, "monthly-dated"), DATED_SCHEMA)


def run_all_series_date(spark: SparkSession, source_dir: str) -> DataFrame:
    """Every observation, unchanged, with its month-end date (NULL for annual rows)."""
    return with_month_end(load_observations(spark, source_dir))


def run_preview_monthly(spark: SparkSession, source_dir: str) -> DataFrame:
    return preview_monthly(load_observations(spark, source_dir))


_SPLIT_SELECT = """SELECT series_id, year, period, CAST(value AS DECIMAL(18,0)) AS value, footnote_codes
FROM obs"""

SPLIT_MONTHLY_SQL = f"""WITH {OBS_CTE}
{_SPLIT_SELECT} WHERE period IS NOT NULL AND period <> 'M13'"""

SPLIT_ANNUAL_SQL = f"""WITH {OBS_CTE}
{_SPLIT_SELECT} WHERE period = 'M13'"""

_MONTH_END_SQL = """CASE WHEN regexp_matches(upper(trim(period)), '^M(0[1-9]|1[0-2])$')
         AND year BETWEEN 1 AND 9999
       THEN last_day(make_date(year, CAST(substr(upper(trim(period)), 2, 2) AS INTEGER), 1)) END"""

MONTHLY_SERIES_DATE_SQL = f"""WITH {OBS_CTE}
SELECT series_id, year, period, CAST(value AS DECIMAL(18,0)) AS value, footnote_codes,
       {_MONTH_END_SQL} AS series_date
FROM obs WHERE period IS NOT NULL AND period <> 'M13'"""

ALL_SERIES_DATE_SQL = f"""SELECT series_id, year, period, value, footnote_codes, loaded_at,
       {_MONTH_END_SQL} AS series_date
FROM observations"""
