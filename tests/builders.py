"""Builders of small hand-made tables for edge-case tests.

All rows built here are made up for the tests.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

OBS_DDL = ("series_id string, year int, period string, value decimal(18,3), "
           "footnote_codes string, loaded_at timestamp")
SERIES_DDL = ("series_id string, supersector_code bigint, industry_code bigint, "
              "data_type_code bigint, seasonal string, series_title string, "
              "footnote_codes string, begin_year int, begin_period string, end_year int, "
              "end_period string")

T0 = dt.datetime(2021, 1, 5, 12, 0, 0)


def dec(v) -> Decimal | None:
    return None if v is None else Decimal(str(v))


def observations(spark: SparkSession, rows) -> DataFrame:
    """Rows of (series_id, year, period, value[, footnote[, loaded_at]])."""
    full = []
    for r in rows:
        sid, year, period, value = r[:4]
        foot = r[4] if len(r) > 4 else None
        loaded = r[5] if len(r) > 5 else T0
        full.append((sid, year, period, dec(value), foot, loaded))
    return spark.createDataFrame(full, OBS_DDL)


def series(spark: SparkSession, rows) -> DataFrame:
    """Rows of (series_id, title); codes are taken from the id."""
    full = []
    for sid, title in rows:
        full.append((sid, int(sid[3:5]), int(sid[3:11]), int(sid[11:13]), sid[2], title,
                     None, 2000, "M01", 2020, "M12"))
    return spark.createDataFrame(full, SERIES_DDL)


def lookups(spark: SparkSession, industries=None):
    """Industries, supersectors, data types and seasonals for the edge cases."""
    industries = industries or [
        (0, "Total nonfarm"),
        (60000000, "Professional and business services"),
        (60000100, "Business support services"),
        (70000000, "Leisure and hospitality"),
    ]
    ind = spark.createDataFrame(
        [(code, "-", "A", name, 2, "T", i) for i, (code, name) in enumerate(industries)],
        "industry_code bigint, naics_code string, publishing_status string, "
        "industry_name string, display_level int, selectable string, sort_sequence bigint")
    sup = spark.createDataFrame([(0, "Total nonfarm"), (60, "Professional and business services"),
                                 (70, "Leisure and hospitality")],
                                "supersector_code bigint, supersector_name string")
    dts = spark.createDataFrame([(1, "ALL EMPLOYEES, THOUSANDS"),
                                 (2, "AVERAGE WEEKLY HOURS OF ALL EMPLOYEES"),
                                 (10, "WOMEN EMPLOYEES, THOUSANDS"),
                                 (11, "AVERAGE WEEKLY EARNINGS OF ALL EMPLOYEES"),
                                 (99, "RESERVED, NOT IN USE")],
                                "data_type_code bigint, data_type_text string")
    sea = spark.createDataFrame([("S", "Seasonally Adjusted"), ("U", "Not Seasonally Adjusted")],
                                "seasonal_code string, seasonal_text string")
    return ind, sup, dts, sea
