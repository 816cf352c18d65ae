"""Review of values: suspect changes, forecasts, and a downloaded extract checked.

The first two jobs look at one series at a time.  A series has at most one
current value per calendar month, so what meets in one group is bounded by the
calendar, however many deliveries stand behind it.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laborstat.functions import norm_key
from laborstat.operators import current_months, narrowed_to, normalized_observations
from laborstat.plans.common import MONTHS_CTE, OBS_CTE, load_observations
from laborstat.sources import read_table

# A yearly change is suspect when it lies more than this many spreads from the typical one.
SUSPECT_SPREADS = 5
# Smallest spread: the unit in which most values are published.
SMALLEST_SPREAD = "0.1"


def _median(values: Column, type_: str) -> Column:
    """Exact median of an array of decimals; an even count gives the mean of the middle two, none gives NULL."""
    ordered, n = F.array_sort(values), F.size(values)
    lower = F.get(ordered, F.floor((n - 1) / 2).cast("int"))
    upper = F.get(ordered, F.floor(n / 2).cast("int"))
    return ((lower + upper) * F.lit("0.5").cast("decimal(1,1)")).cast(type_)


def suspect_observations(observations: DataFrame) -> DataFrame:
    """Current values whose yearly change is far from what is usual for their series.

    Usual is the median yearly change, and the spread the median distance from
    it.  All comparisons are exact decimals.  The twelve values of a year share
    a row, so a task sorts and gathers years instead of months.  Values without
    a year are compared with the greatest of them.
    """
    by_month = F.array(*[F.max(F.when(F.col("month") == month, F.col("value"))) for month in range(1, 13)])
    years = (current_months(observations).repartition("series_id")
             .groupBy("series_id", "year").agg(by_month.alias("values")))
    year_ago = F.first("values").over(Window.partitionBy("series_id").orderBy("year").rangeBetween(-1, -1))
    before = F.when(F.col("year").isNull(), F.array_repeat(F.array_max("values"), 12)).otherwise(year_ago)
    series = (years.withColumn("before", before).where(F.col("before").isNotNull())
              .groupBy("series_id").agg(F.collect_list(F.struct("year", "values", "before")).alias("years")))
    changes = F.array_compact(F.zip_with(F.flatten("years.values"), F.flatten("years.before"), lambda now, then: now - then))
    distances = F.transform("changes", lambda change: F.abs(change - F.col("typical_change")))
    smallest = F.lit(SMALLEST_SPREAD).cast("decimal(21,5)")
    return (series.withColumn("changes", changes)
            .withColumn("typical_change", _median(F.col("changes"), "decimal(20,4)"))
            .withColumn("spread", F.greatest(_median(distances, "decimal(21,5)"), smallest))
            .select("series_id", "typical_change", "spread", F.inline("years"))
            .select("*", F.posexplode("values").alias("place", "value"))
            .withColumn("year_change", F.col("value") - F.get("before", F.col("place")))
            .where(F.abs(F.col("year_change") - F.col("typical_change"))
                   > F.col("spread") * SUSPECT_SPREADS)
            .select("series_id", "year", F.format_string("M%02d", F.col("place") + 1).alias("period"),
                    "value", "year_change", "typical_change", "spread"))


def run_suspect_observations(spark: SparkSession, source_dir: str) -> DataFrame:
    return suspect_observations(load_observations(spark, source_dir))


def _sql_median(column: str, source: str, name: str, type_: str) -> str:
    """SQL: exact median of ``column`` per series from the middle ranks."""
    return f"""(SELECT series_id, CAST(sum({column}) * 0.5 * (3 - count(*)) AS {type_}) AS {name}
    FROM (SELECT series_id, {column}, count(*) OVER (PARTITION BY series_id) AS n,
                 row_number() OVER (PARTITION BY series_id ORDER BY {column}) AS place FROM {source})
    WHERE place IN ((n + 1) // 2, (n + 2) // 2) GROUP BY series_id)"""


SUSPECT_OBSERVATIONS_SQL = f"""WITH {OBS_CTE}, {MONTHS_CTE},
changes AS (
    SELECT m.*, m.value - y.value AS year_change FROM months m
    JOIN months y ON y.series_id = m.series_id AND y.month_index = m.month_index - 12
), typical AS {_sql_median('year_change', 'changes', 'typical_change', 'DECIMAL(20,4)')},
distances AS (
    SELECT *, abs(year_change - typical_change) AS distance FROM changes JOIN typical USING (series_id)
), spreads AS {_sql_median('distance', 'distances', 'middle', 'DECIMAL(21,5)')}
SELECT series_id, year, 'M' || lpad(CAST(month AS VARCHAR), 2, '0') AS period, value, year_change,
       typical_change, greatest(middle, 0.1) AS spread
FROM distances JOIN spreads USING (series_id) WHERE distance > 5 * greatest(middle, 0.1)"""


# Fewest values for which a series is forecast.
FORECAST_VALUES = 60
# Weight of a value against one a year younger.
YEARLY_WEIGHT = 0.5
# Ages in years beyond which the weight stays the same, so that it never becomes 0.
OLDEST_WEIGHED = 100


def series_forecast(observations: DataFrame, yearly_weight: float = YEARLY_WEIGHT) -> DataFrame:
    """Forecast each series twelve months ahead from its current values; see ``forecast_months``."""
    return forecast_months(current_months(observations), yearly_weight)


def forecast_months(values: DataFrame, yearly_weight: float = YEARLY_WEIGHT) -> DataFrame:
    """Forecast each series twelve months ahead, and test the method on its last twelve months.

    ``values`` has one row per series and month, as ``current_months`` returns them.

    The model is a level for each calendar month plus one common trend, fitted
    by least squares in which a value counts ``yearly_weight`` times as much as
    one a year younger.  The test forecasts are fitted on the values before the
    test months only.  A calendar month without any value gets the level of
    all months.  Series with fewer than 60 values are left out.
    """
    whole = Window.partitionBy("series_id")
    months = (values
              .withColumns({"last": F.max("month_index").over(whole),
                            "n": F.count("value").over(whole)})
              .where(F.col("n") >= FORECAST_VALUES))
    # Each value serves the forecast made at the end and the one made a year before.
    origins = F.array(F.struct((F.col("last") - 12).alias("origin"), F.lit(True).alias("is_test")),
                      F.struct(F.col("last").alias("origin"), F.lit(False).alias("is_test")))
    rows = months.select("series_id", "month", "month_index", "value", F.inline(origins))
    known = F.col("month_index") <= F.col("origin")
    age = F.floor((F.col("origin") - F.col("month_index")) / 12) + 1
    y = F.col("value").cast("double")
    weighed = rows.withColumns({
        "age": F.when(known, age.cast("double")), "y": F.when(known, y),
        "w": F.when(known, F.pow(F.lit(yearly_weight), F.least(age, F.lit(OLDEST_WEIGHED))))})
    w, a, v = F.col("w"), F.col("age"), F.col("y")
    sums = weighed.groupBy("series_id", "is_test", "origin", "month").agg(
        F.max(F.when(~known, F.col("value"))).alias("actual"), F.sum(w).alias("w"),
        F.sum(w * a).alias("wa"), F.sum(w * v).alias("wy"),
        F.sum(w * a * a).alias("waa"), F.sum(w * a * v).alias("way"))
    # Trend from the differences within each calendar month, so the season does not enter it.
    fits = sums.groupBy("series_id", "is_test", "origin").agg(
        F.try_divide(F.sum(F.col("way") - F.col("wa") * F.col("wy") / F.col("w")),
                     F.sum(F.col("waa") - F.col("wa") * F.col("wa") / F.col("w"))).alias("trend"),
        (F.sum("wy") / F.sum("w")).alias("mean_y"), (F.sum("wa") / F.sum("w")).alias("mean_age"),
        F.map_from_entries(F.collect_list(F.struct(
            "month", F.struct("actual", (F.col("wy") / F.col("w")).alias("y"),
                              (F.col("wa") / F.col("w")).alias("age"))))).alias("by_month"))
    target = F.col("origin") + F.col("ahead")
    ahead = (fits.withColumn("ahead", F.explode(F.sequence(F.lit(1), F.lit(12))))
             .withColumns({"year": F.floor(target / 12).cast("int"),
                           "month": (F.pmod(target, F.lit(12)) + 1).cast("int")})
             .withColumn("fit", F.try_element_at("by_month", F.col("month"))))
    forecast = (F.coalesce("fit.y", "mean_y")
                - F.coalesce("trend", F.lit(0.0)) * F.coalesce("fit.age", "mean_age"))
    return ahead.select("series_id", "year", "month", "is_test",
                        F.col("fit.actual").alias("actual"), forecast.alias("forecast"))


def run_series_forecast(spark: SparkSession, source_dir: str) -> DataFrame:
    return series_forecast(load_observations(spark, source_dir))


_KEY = ("series_id", "year", "period")


def extract_value_check(extract: DataFrame, observations: DataFrame) -> DataFrame:
    """Each value of an extract as current, outdated, different or unknown, and the keys it lacks.

    ``missing`` keys are those delivered for a series of the extract within
    the years that the extract holds of it.  NULL is a value like any other.
    """
    held = (extract.withColumns({"series_id": norm_key("series_id"), "period": norm_key("period")})
            .select(*_KEY, "value", F.lit(None).cast("timestamp").alias("loaded_at"),
                    F.lit(True).alias("in_extract")))
    spans = held.groupBy("series_id").agg(F.min("year").alias("first_year"),
                                          F.max("year").alias("last_year"))
    delivered = (narrowed_to(normalized_observations(observations), spans)
                 .where(F.col("period").isNotNull())
                 .select(*_KEY, "value", "loaded_at", F.lit(False).alias("in_extract")))
    # One row per key and value, then one per key: the headline series' many deliveries of a
    # month are combined before they are shuffled.
    values = held.unionByName(delivered).groupBy(*_KEY, "value").agg(
        F.max("loaded_at").alias("loaded_at"), F.max("in_extract").alias("in_extract"))
    latest = F.max(F.when(F.col("loaded_at").isNotNull(), F.struct("loaded_at", "value")))
    keys = (values.groupBy(*_KEY).agg(latest.alias("latest"))
            .join(spans, "series_id")
            .where(F.col("year").between(F.col("first_year"), F.col("last_year"))))
    extracted = values.where("in_extract").select(
        *_KEY, F.col("value").alias("extract_value"), "in_extract",
        F.col("loaded_at").isNotNull().alias("was_delivered"))
    status = (F.when(F.col("in_extract").isNull(), "missing")
              .when(F.col("latest").isNull(), "unknown")
              .when(F.col("extract_value").eqNullSafe(F.col("latest.value")), "current")
              .when(F.col("was_delivered"), "outdated").otherwise("different"))
    return keys.join(extracted, list(_KEY), "left").select(
        *_KEY, "extract_value", F.col("latest.value").alias("current_value"),
        status.alias("status"))


def run_extract_value_check(spark: SparkSession, source_dir: str) -> DataFrame:
    return extract_value_check(read_table(spark, source_dir, "observations_extract"),
                               load_observations(spark, source_dir))


EXTRACT_VALUE_CHECK_SQL = f"""WITH {OBS_CTE},
latest AS (
    SELECT series_id, year, period, value FROM (
        SELECT *, row_number() OVER (PARTITION BY series_id, year, period
                                     ORDER BY loaded_at DESC, value DESC NULLS LAST) AS place
        FROM obs WHERE period IS NOT NULL) WHERE place = 1
), held AS (
    SELECT DISTINCT upper(trim(series_id)) AS series_id, year, upper(trim(period)) AS period, value
    FROM observations_extract
)
SELECT h.series_id, h.year, h.period, h.value AS extract_value, l.value AS current_value,
       CASE WHEN l.series_id IS NULL THEN 'unknown'
            WHEN h.value IS NOT DISTINCT FROM l.value THEN 'current'
            WHEN EXISTS (SELECT 1 FROM obs o WHERE o.series_id = h.series_id AND o.year = h.year
                         AND o.period = h.period AND o.value IS NOT DISTINCT FROM h.value)
            THEN 'outdated' ELSE 'different' END AS status
FROM held h LEFT JOIN latest l
  ON l.series_id = h.series_id AND l.year = h.year AND l.period = h.period
UNION ALL
SELECT l.series_id, l.year, l.period, NULL, l.value, 'missing'
FROM latest l JOIN (SELECT series_id, min(year) AS a, max(year) AS b FROM held GROUP BY 1) s
  ON s.series_id = l.series_id AND l.year BETWEEN s.a AND s.b
WHERE NOT EXISTS (SELECT 1 FROM held h WHERE h.series_id = l.series_id AND h.year = l.year
                  AND h.period = l.period)"""
