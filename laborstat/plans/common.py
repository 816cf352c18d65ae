"""Inputs shared by the plans, and SQL building blocks of their restated results.

The ``*_SQL`` constants in the plan modules restate, in plain SQL over the
delivered tables (one view per table), what each analysis returns.  The
tests run them in DuckDB and compare.  The fragments here are the shared
parts: normalised observations, the labelled catalogue, and exact rounding.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laborstat.operators import labeled_series
from laborstat.sources import read_table, read_tables

# Label texts and codes the analyses select on.
SEASONALLY_ADJUSTED = "Seasonally Adjusted"
ALL_EMPLOYEES = "ALL EMPLOYEES, THOUSANDS"
WOMEN_EMPLOYEES = "WOMEN EMPLOYEES, THOUSANDS"
BUSINESS = "business"
PROFESSIONAL_BUSINESS = "Professional and Business Services"
HOURS_TYPE = 2
EARNINGS_TYPE = 11
ALL_EMPLOYEES_TYPE = 1
HEADLINE_SERIES = "CES0000000001"


def load_labels(spark: SparkSession, source_dir: str) -> DataFrame:
    """The labelled series dimension built from a folder of tables."""
    return labeled_series(*read_tables(spark, source_dir, "series", "industries",
                                       "supersectors", "data_types", "seasonals"))


def load_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    """The observations table of a folder of tables."""
    return read_table(spark, source_dir, "observations")


# ---------------------------------------------------------------------------
# SQL fragments for the restated results.

# Common table expressions: normalised observations and the labelled catalogue.
OBS_CTE = """obs AS (
    SELECT upper(trim(series_id)) AS series_id, year, upper(trim(period)) AS period,
           value, footnote_codes, loaded_at
    FROM observations
)"""

LABELS_CTE = """labels AS (
    SELECT upper(trim(s.series_id)) AS series_id, s.series_title, s.industry_code,
           i.industry_name, s.supersector_code, p.supersector_name, s.data_type_code,
           d.data_type_text, s.seasonal, n.seasonal_text
    FROM (SELECT DISTINCT * FROM series) s
    LEFT JOIN industries i ON s.industry_code = i.industry_code
    LEFT JOIN supersectors p ON s.supersector_code = p.supersector_code
    LEFT JOIN data_types d ON s.data_type_code = d.data_type_code
    LEFT JOIN seasonals n ON upper(trim(s.seasonal)) = upper(trim(n.seasonal_code))
)"""

LABELED_CTE = f"""{OBS_CTE},
{LABELS_CTE},
labeled AS (
    SELECT o.series_id, o.year, o.period, o.value, o.loaded_at, l.series_title,
           l.industry_code, l.industry_name, l.supersector_code, l.supersector_name,
           l.data_type_code, l.data_type_text, l.seasonal, l.seasonal_text
    FROM obs o LEFT JOIN labels l ON o.series_id = l.series_id
)"""


# Common table expression (after OBS_CTE): the current value of every series and month.
MONTHS_CTE = """months AS (
    SELECT series_id, year, month, year * 12 + month - 1 AS month_index, value
    FROM (SELECT *, CAST(substr(period, 2) AS INTEGER) AS month,
                 row_number() OVER (PARTITION BY series_id, year, period
                                    ORDER BY loaded_at DESC, value DESC NULLS LAST) AS place
          FROM obs WHERE regexp_matches(period, '^M(0[1-9]|1[0-2])$'))
    WHERE place = 1 AND value IS NOT NULL
)"""


def sql_label_is(column: str, text: str) -> str:
    """SQL test: ``column`` equals ``text`` ignoring case and outer spaces."""
    return f"lower(trim({column})) = '{text.lower()}'"


def sql_mentions(column: str, word: str) -> str:
    """SQL test: ``column`` contains ``word`` ignoring case."""
    return f"contains(lower({column}), '{word.lower()}')"


def sql_rounded_mean(total: str, n: str) -> str:
    """SQL: exact two-place mean of a three-place decimal sum, half away from zero."""
    return (f"CASE WHEN {n} > 0 THEN CAST(CAST(sign({total}) * "
            f"((CAST(abs({total}) * 1000 AS HUGEINT) * 2 + 10 * {n}) // (20 * {n})) "
            f"AS DECIMAL(18,0)) * 0.01 AS DECIMAL(18,2)) END")


def sql_round_double(x: str) -> str:
    """SQL: a double rounded to two places half away from zero."""
    return f"CAST(CAST({x} AS DECIMAL(28,7)) AS DECIMAL(18,2))"


def sql_round_decimal(x: str) -> str:
    """SQL: a decimal rounded to two places half away from zero."""
    return f"CAST({x} AS DECIMAL(18,2))"
