"""Employment by industry and month: the report, the wide panel, downturns and checks.

All jobs work on current values, the last delivered value of each series and
month.  They pick their series by the shape of the id and reduce the
deliveries before anything else, so what follows is at most one row per series
and month, however often a series was published again.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import (
    DecimalType,
    DoubleType,
    IntegerType,
    LongType,
    StringType,
    StructField,
    StructType,
)

from laborstat.functions import double_ratio, series_id_parts
from laborstat.operators import current_months, current_value, monthly_deliveries, store_table
from laborstat.plans.common import MONTHS_CTE, OBS_CTE, load_observations
from laborstat.session import work_path
from laborstat.sources import read_table

# Ids of seasonally adjusted all-employee series: of any industry, and of supersector totals.
EMPLOYMENT_IDS = "^CES[0-9]{8}01$"
SUPERSECTOR_IDS = "^CES[0-9]{2}00000001$"
# Ids of industry series, adjusted or not, of any data type.
INDUSTRY_IDS = "^CE[SU][0-9]{10}$"


def employment_report(observations: DataFrame, supersectors: DataFrame) -> DataFrame:
    """Each supersector's monthly employment, its changes and its part in total growth.

    Changes are against one and twelve calendar months earlier, NULL where
    that month has no value.  ``contribution`` divides the yearly change by
    the headline total (supersector 0) of twelve months earlier.
    """
    def earlier(months: int):
        by_month = Window.partitionBy("supersector_code").orderBy("month_index")
        return F.max("level").over(by_month.rangeBetween(-months, -months))

    levels = (current_months(observations, SUPERSECTOR_IDS)
              .withColumn("supersector_code", series_id_parts("series_id")["supersector_code"])
              .withColumnRenamed("value", "level")
              .withColumns({"month_ago": earlier(1), "year_ago": earlier(12)}))
    # The headline total is also sent to the month twelve months on, as the base of growth there.
    sent = F.when(F.col("supersector_code") == 0, F.array(F.lit(0), F.lit(12))).otherwise(
        F.array(F.lit(0)))
    base = F.max(F.when(F.col("months_on") == 12, F.col("level"))).over(
        Window.partitionBy("target_month"))
    year_change = F.col("level") - F.col("year_ago")
    return (levels.withColumn("months_on", F.explode(sent))
            .withColumn("target_month", F.col("month_index") + F.col("months_on"))
            .withColumn("base", base).where(F.col("months_on") == 0)
            .join(supersectors, "supersector_code")
            .select("year", "month", "supersector_code", "supersector_name", "level",
                    (F.col("level") - F.col("month_ago")).alias("month_change"),
                    year_change.alias("year_change"),
                    double_ratio(year_change, "year_ago").alias("growth"),
                    double_ratio(year_change, "base").alias("contribution")))


def run_employment_report(spark: SparkSession, source_dir: str) -> DataFrame:
    return employment_report(load_observations(spark, source_dir),
                             read_table(spark, source_dir, "supersectors"))


EMPLOYMENT_REPORT_SQL = f"""WITH {OBS_CTE}, {MONTHS_CTE}
SELECT m.year, m.month, s.supersector_code, s.supersector_name, m.value AS level,
       m.value - p.value AS month_change, m.value - y.value AS year_change,
       CAST(m.value - y.value AS DOUBLE) / nullif(CAST(y.value AS DOUBLE), 0) AS growth,
       CAST(m.value - y.value AS DOUBLE) / nullif(CAST(h.value AS DOUBLE), 0) AS contribution
FROM supersectors s
JOIN months m ON m.series_id = 'CES' || lpad(CAST(s.supersector_code AS VARCHAR), 2, '0') || '00000001'
LEFT JOIN months p ON p.series_id = m.series_id AND p.month_index = m.month_index - 1
LEFT JOIN months y ON y.series_id = m.series_id AND y.month_index = m.month_index - 12
LEFT JOIN months h ON h.series_id = 'CES0000000001' AND h.month_index = m.month_index - 12"""


def employment_downturns(observations: DataFrame) -> DataFrame:
    """Every run of months in which an industry employs fewer than at its highest earlier month.

    The month before such a run is the peak.  A month at or above all earlier
    ones therefore opens a stretch, the months below it belong to the stretch,
    and the next stretch opens with the recovery.
    """
    so_far = Window.partitionBy("series_id").orderBy("month_index")
    highest_before = F.max("value").over(so_far.rowsBetween(Window.unboundedPreceding, -1))
    months = (current_months(observations, EMPLOYMENT_IDS)
              .withColumn("date", F.col("year") * 100 + F.col("month"))
              .withColumn("below", F.coalesce(F.col("value") < highest_before, F.lit(False)))
              .withColumn("stretch", F.count_if(~F.col("below")).over(so_far)))
    lowest = F.min(F.when(F.col("below"), F.struct("value", "date")))
    stretches = months.groupBy("series_id", "stretch").agg(
        F.min("date").alias("peak_month"),
        F.max(F.when(~F.col("below"), F.col("value"))).alias("peak_value"),
        lowest["value"].alias("trough_value"), lowest["date"].alias("trough_month"))
    next_start = F.lead("peak_month").over(Window.partitionBy("series_id").orderBy("stretch"))
    return (stretches.withColumn("recovery_month", next_start)
            .where(F.col("trough_month").isNotNull())
            .select("series_id", "peak_month", "peak_value", "trough_month", "trough_value",
                    "recovery_month",
                    double_ratio(F.col("peak_value") - F.col("trough_value"), "peak_value")
                    .alias("loss")))


def run_employment_downturns(spark: SparkSession, source_dir: str) -> DataFrame:
    return employment_downturns(load_observations(spark, source_dir))


# Restated from each month below the record: its peak is the last earlier month at the record
# that stood then, and its recovery the first later month that reaches it.
EMPLOYMENT_DOWNTURNS_SQL = f"""WITH {OBS_CTE}, {MONTHS_CTE},
records AS (
    SELECT series_id, month_index, year * 100 + month AS date, value,
           max(value) OVER (PARTITION BY series_id ORDER BY month_index) AS record
    FROM months WHERE regexp_matches(series_id, '{EMPLOYMENT_IDS}')
), low AS (
    SELECT r.series_id, r.date, r.value, r.record,
           (SELECT max(p.date) FROM records p WHERE p.series_id = r.series_id
              AND p.month_index < r.month_index AND p.value = r.record) AS peak_month,
           (SELECT min(n.date) FROM records n WHERE n.series_id = r.series_id
              AND n.month_index > r.month_index AND n.value >= r.record) AS recovery_month
    FROM records r WHERE r.value < r.record
)
SELECT series_id, peak_month, record AS peak_value, arg_min(date, (value, date)) AS trough_month,
       min(value) AS trough_value, recovery_month,
       CAST(record - min(value) AS DOUBLE) / nullif(CAST(record AS DOUBLE), 0) AS loss
FROM low GROUP BY series_id, peak_month, record, recovery_month"""


# Data types of the panel's columns.
PANEL_TYPES = {"employees": 1, "women": 10, "weekly_hours": 2, "hourly_pay": 3,
               "weekly_earnings": 11}

PANEL_SCHEMA = StructType([
    StructField("industry_code", LongType()),
    StructField("industry_name", StringType()),
    StructField("seasonal", StringType()),
    StructField("year", IntegerType()),
    StructField("month", IntegerType()),
    *[StructField(name, DecimalType(18, 3)) for name in PANEL_TYPES],
    StructField("weekly_payroll", DoubleType()),
])


def _industry_deliveries(observations: DataFrame) -> DataFrame:
    """Monthly rows of the industry series with their codes, cut from ids already known as valid."""
    sid = F.col("series_id")
    return monthly_deliveries(observations, INDUSTRY_IDS).select(
        F.substring(sid, 4, 8).cast("bigint").alias("industry_code"),
        F.substring(sid, 3, 1).alias("seasonal"),
        F.substring(sid, 12, 2).cast("bigint").alias("data_type_code"),
        "year", "month", "value", "loaded_at")


def industry_month_panel(observations: DataFrame, industries: DataFrame) -> DataFrame:
    """One row per industry, seasonal flag and month with its main figures side by side.

    ``weekly_payroll`` is in thousand dollars, NULL unless employees, hours
    and hourly pay are all known.
    """
    wide = (_industry_deliveries(observations)
            .where(F.col("data_type_code").isin(*PANEL_TYPES.values()))
            .groupBy("industry_code", "seasonal", "year", "month")
            .agg(*[current_value(F.col("data_type_code") == code).alias(name)
                   for name, code in PANEL_TYPES.items()])
            .where(F.coalesce(*PANEL_TYPES).isNotNull()))
    employees, hours, pay = (F.col(c).cast("double")
                             for c in ("employees", "weekly_hours", "hourly_pay"))
    return (wide.join(industries.select("industry_code", "industry_name"), "industry_code", "left")
            .withColumn("weekly_payroll", employees * hours * pay)
            .select(*PANEL_SCHEMA.fieldNames()))


def run_industry_month_panel(spark: SparkSession, source_dir: str) -> DataFrame:
    """Write the panel and return the stored table."""
    return store_table(industry_month_panel(load_observations(spark, source_dir),
                                            read_table(spark, source_dir, "industries")),
                       work_path(spark, "industry-months"), PANEL_SCHEMA)


_PANEL_COLUMNS_SQL = ", ".join(f"max(CASE WHEN data_type = {code} THEN value END) AS {name}"
                               for name, code in PANEL_TYPES.items())

INDUSTRY_MONTH_PANEL_SQL = f"""WITH {OBS_CTE}, {MONTHS_CTE},
wide AS (
    SELECT CAST(substr(series_id, 4, 8) AS BIGINT) AS industry_code,
           substr(series_id, 3, 1) AS seasonal, year, month, {_PANEL_COLUMNS_SQL}
    FROM (SELECT *, TRY_CAST(substr(series_id, 12, 2) AS INTEGER) AS data_type FROM months
          WHERE regexp_matches(series_id, '{INDUSTRY_IDS}'))
    WHERE data_type IN (1, 2, 3, 10, 11) GROUP BY ALL
)
SELECT w.industry_code, i.industry_name, seasonal, year, month, {', '.join(PANEL_TYPES)},
       CAST(employees AS DOUBLE) * CAST(weekly_hours AS DOUBLE) * CAST(hourly_pay AS DOUBLE)
         AS weekly_payroll
FROM wide w LEFT JOIN industries i ON i.industry_code = w.industry_code"""


# Lines of the industry list that are searched in one task.
RANGE_LINES = 10_000


def industry_parents(industries: DataFrame, range_lines: int = RANGE_LINES) -> DataFrame:
    """Each industry with the code of the one it is listed under, NULL at the top.

    The list is an outline: a line belongs to the nearest line above it that
    is indented less.  Every line is offered to all deeper levels, and each
    level is searched within ranges of ``sort_sequence``.  Where a range holds
    no such line above, the last one of the ranges before it counts.
    """
    levels = [row[0] for row in industries.select("display_level").distinct().collect()]
    own = F.col("display_level")
    deeper = F.filter(F.array(*map(F.lit, levels)), lambda level: level > own)
    line = industries.select("industry_code", "industry_name", "sort_sequence", "display_level",
                             F.floor(F.col("sort_sequence") / range_lines).alias("range"))
    offers = line.withColumn("level", F.explode(F.concat(F.array(own), deeper)))
    is_own = F.col("level") == own
    offered = F.when(~is_own, F.struct("sort_sequence", "industry_code"))
    above = lambda *within: Window.partitionBy(*within).rowsBetween(Window.unboundedPreceding, -1)
    in_range = F.max(offered).over(above("range", "level").orderBy("sort_sequence", "industry_code"))
    before = (offers.groupBy("range", "level").agg(F.max(offered).alias("last"))
              .select("range", "level", F.max("last").over(above("level").orderBy("range")).alias("before")))
    return (offers.withColumn("nearest", in_range).where(is_own).join(before, ["range", "level"])
            .select("industry_code", "industry_name",
                    F.coalesce("nearest", "before")["industry_code"].alias("parent_code")))


def lowest_industries(industries: DataFrame) -> DataFrame:
    """Codes of the industries with none below them."""
    outline = industry_parents(industries)
    parents = outline.select(F.col("parent_code").alias("industry_code"))
    return outline.select("industry_code").join(parents, "industry_code", "left_anti")


def industry_rollup_check(observations: DataFrame, industries: DataFrame) -> DataFrame:
    """Published employment of each industry beside the sum over the industries right below it.

    Every level counts once for its own industry and once for the parent, so
    the observations are read once.
    """
    outline = industry_parents(industries)
    levels = (current_months(observations, EMPLOYMENT_IDS)
              .withColumn("industry_code", series_id_parts("series_id")["industry_code"])
              .join(outline.select("industry_code", "parent_code"), "industry_code"))
    uses = F.array(F.struct(F.col("industry_code").alias("code"), F.lit(False).alias("is_child")),
                   F.struct(F.col("parent_code").alias("code"), F.lit(True).alias("is_child")))
    sums = (levels.select("year", "month", "value", F.inline(uses)).where(F.col("code").isNotNull())
            .groupBy("code", "year", "month")
            .agg(F.max(F.when(~F.col("is_child"), F.col("value"))).alias("level"),
                 F.count_if("is_child").alias("reporting"),
                 F.sum(F.when(F.col("is_child"), F.col("value"))).alias("children_sum"))
            .where(F.col("level").isNotNull() & (F.col("reporting") > 0)))
    children = outline.groupBy(F.col("parent_code").alias("code")).agg(
        F.count(F.lit(1)).alias("children"))
    names = industries.select(F.col("industry_code").alias("code"), "industry_name")
    return (sums.join(children, "code").join(names, "code")
            .select(F.col("code").alias("industry_code"), "industry_name", "year", "month", "level",
                    "children", "reporting", "children_sum",
                    (F.col("level") - F.col("children_sum")).alias("gap")))


def run_industry_rollup_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return industry_rollup_check(load_observations(spark, source_dir),
                                 read_table(spark, source_dir, "industries"))


INDUSTRY_ROLLUP_CHECK_SQL = f"""WITH {OBS_CTE}, {MONTHS_CTE},
outline AS (
    SELECT c.industry_code, (
        SELECT arg_max(p.industry_code, (p.sort_sequence, p.industry_code)) FROM industries p
        WHERE p.display_level < c.display_level
          AND (p.sort_sequence, p.industry_code) < (c.sort_sequence, c.industry_code)) AS parent
    FROM industries c
), levels AS (
    SELECT i.industry_code, m.year, m.month, m.value FROM industries i JOIN months m
      ON m.series_id = 'CES' || lpad(CAST(i.industry_code AS VARCHAR), 8, '0') || '01'
), sums AS (
    SELECT o.parent, l.year, l.month, count(*) AS reporting, sum(l.value) AS children_sum
    FROM levels l JOIN outline o USING (industry_code) GROUP BY ALL
)
SELECT l.industry_code, i.industry_name, l.year, l.month, l.value AS level,
       (SELECT count(*) FROM outline o WHERE o.parent = l.industry_code) AS children,
       s.reporting, s.children_sum, l.value - s.children_sum AS gap
FROM levels l JOIN industries i USING (industry_code)
JOIN sums s ON s.parent = l.industry_code AND s.year = l.year AND s.month = l.month"""


def seasonal_factors(observations: DataFrame) -> DataFrame:
    """How far unadjusted values lie from adjusted ones in each calendar month.

    Per industry, data type and month: the mean and extremes over the years of
    unadjusted / adjusted.
    """
    pairs = (_industry_deliveries(observations)
             .groupBy("industry_code", "data_type_code", "year", "month")
             .agg(current_value(F.col("seasonal") == "U").alias("unadjusted"),
                  current_value(F.col("seasonal") == "S").alias("adjusted")))
    return (pairs.withColumn("ratio", double_ratio("unadjusted", "adjusted"))
            .where(F.col("ratio").isNotNull())
            .groupBy("industry_code", "data_type_code", "month")
            .agg(F.count("ratio").alias("years"), F.avg("ratio").alias("factor"),
                 F.min("ratio").alias("lowest"), F.max("ratio").alias("highest")))


def run_seasonal_factors(spark: SparkSession, source_dir: str) -> DataFrame:
    return seasonal_factors(load_observations(spark, source_dir))


SEASONAL_FACTORS_SQL = f"""WITH {OBS_CTE}, {MONTHS_CTE},
ratios AS (
    SELECT s.series_id, s.month, CAST(u.value AS DOUBLE) / CAST(s.value AS DOUBLE) AS ratio
    FROM months s JOIN months u ON u.series_id = 'CEU' || substr(s.series_id, 4)
      AND u.month_index = s.month_index
    WHERE regexp_matches(s.series_id, '^CES[0-9]{{10}}$') AND s.value <> 0
)
SELECT CAST(substr(series_id, 4, 8) AS BIGINT) AS industry_code,
       CAST(substr(series_id, 12, 2) AS BIGINT) AS data_type_code, month, count(*) AS years,
       avg(ratio) AS factor, min(ratio) AS lowest, max(ratio) AS highest
FROM ratios GROUP BY series_id, month"""
