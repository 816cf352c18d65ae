"""Adjusting monthly series: their season, their annual averages, and breaks in their course.

A series has at most one current value per calendar month.  Deliveries are
reduced to those before a series' months meet in one group, so a group is
bounded by the calendar, however often the series was published.
"""

from __future__ import annotations

from math import expm1

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laborstat.functions import double_ratio, is_annual, is_month, month_number
from laborstat.operators import (
    current_months,
    current_value,
    monthly_deliveries,
    normalized_observations,
    spread_groups,
)
from laborstat.plans.common import MONTHS_CTE, OBS_CTE, load_observations

# Adjusted and unadjusted series of a kind differ in the third character of their ids only.
ADJUSTED, UNADJUSTED = "CES", "CEU"
EITHER_IDS = "^CE[SU]"


def seasonal_adjustment(observations: DataFrame) -> DataFrame:
    """Each unadjusted series adjusted for its season, beside the published adjusted value.

    The trend is a centred average over a year.  A month's factor is the mean
    ratio to the trend of its calendar month over five years.
    """
    flag = F.substring("series_id", 1, 3)
    months = (monthly_deliveries(observations, EITHER_IDS)
              .select(F.expr("substring(series_id, 4)").alias("rest"), "year", "month",
                      "series_id", "value", "loaded_at")
              .repartition("rest", "year", "month").groupBy("rest", "year", "month")
              .agg(current_value(flag == UNADJUSTED).alias("value"),
                   current_value(flag == ADJUSTED).alias("published"))
              .where(F.col("value").isNotNull())
              .withColumn("month_index", F.col("year") * 12 + F.col("month") - 1))
    series = Window.partitionBy("rest").orderBy("month_index")
    # Running totals give the sum of any successive months as a difference.
    months = months.withColumn("running", F.sum("value").over(series))
    until = lambda months_on: F.coalesce(
        F.lead("running", months_on).over(series) if months_on > 0 else F.lag("running", -months_on).over(series),
        F.lit(0))
    # Both sums together count the first and last month once and all others twice.
    twice = (until(6) - until(-7) + until(5) - until(-6)).cast("double")
    whole_year = F.lead("month_index", 6).over(series) - F.lag("month_index", 6).over(series) == 12
    trend = F.when(whole_year, twice / 24)
    around = Window.partitionBy("rest", "month").orderBy("year").rangeBetween(-2, 2)
    return (months.withColumn("ratio", double_ratio("value", trend))
            .withColumn("factor", F.avg("ratio").over(around))
            .select(F.concat(F.lit(UNADJUSTED), "rest").alias("series_id"), "year", "month", "value",
                    "factor", double_ratio("value", "factor").alias("adjusted"), "published"))


def run_seasonal_adjustment(spark: SparkSession, source_dir: str) -> DataFrame:
    return seasonal_adjustment(load_observations(spark, source_dir))


SEASONAL_ADJUSTMENT_SQL = f"""WITH {OBS_CTE}, {MONTHS_CTE},
unadjusted AS (
    SELECT * FROM months WHERE starts_with(series_id, 'CEU')
), trends AS (
    SELECT m.series_id, m.month_index,
           CAST(sum(o.value * CASE WHEN abs(o.month_index - m.month_index) = 6 THEN 1 ELSE 2 END) AS DOUBLE)
             / 24 AS trend
    FROM unadjusted m JOIN unadjusted o ON o.series_id = m.series_id
      AND o.month_index BETWEEN m.month_index - 6 AND m.month_index + 6
    GROUP BY ALL HAVING count(*) = 13
), ratios AS (
    SELECT series_id, year, month, CAST(value AS DOUBLE) / trend AS ratio
    FROM unadjusted JOIN trends USING (series_id, month_index) WHERE trend <> 0
), factors AS (
    SELECT m.series_id, m.year, m.month, avg(r.ratio) AS factor
    FROM unadjusted m JOIN ratios r ON r.series_id = m.series_id AND r.month = m.month
      AND r.year BETWEEN m.year - 2 AND m.year + 2
    GROUP BY ALL
)
SELECT u.series_id, u.year, u.month, u.value, f.factor,
       CAST(u.value AS DOUBLE) / nullif(f.factor, 0) AS adjusted, p.value AS published
FROM unadjusted u LEFT JOIN factors f USING (series_id, year, month)
LEFT JOIN months p ON p.series_id = 'CES' || substr(u.series_id, 4) AND p.month_index = u.month_index"""


def smoothest_ratios(values: np.ndarray, years: np.ndarray, averages: dict[int, float]) -> np.ndarray:
    """The ratios of least squared steps with which each year in ``averages`` has its average.

    ``years`` tells the year of each value.  The ratios that take the smallest
    steps are those of a random walk that is known at its yearly sums, so one
    equation for each year, and one for the level, settle them.
    """
    scale = values.mean()
    yearly = np.array([np.where(years == year, values / scale, 0) for year in averages])
    sums = 12 * np.array(list(averages.values())) / scale
    # How far each month moves with a pull on a year: the pulls from there on, added up from the start.
    pulls = np.cumsum(yearly[:, ::-1], axis=1)[:, ::-1]
    pulls[:, 0] = 0
    moves, totals = np.cumsum(pulls, axis=1), yearly.sum(axis=1)
    equations = np.block([[yearly @ moves.T, totals[:, None]], [totals[None], np.zeros((1, 1))]])
    *forces, level = np.linalg.solve(equations, np.append(sums, 0))
    return level + np.array(forces) @ moves


def _benchmark(months: pa.Table) -> pa.Table:
    """Ratios of one series, whose annual averages come as month 13."""
    months = months.sort_by([("year", "ascending"), ("month", "ascending")])
    month = months["month"].to_numpy()
    averages = {row["year"]: float(row["value"]) for row in months.filter(month == 13).to_pylist()}
    originals = months.filter(month < 13)
    years, values = originals["year"].to_numpy(), originals["value"].cast(pa.float64()).to_numpy()
    complete = [int(year) for year, n in zip(*np.unique(years, return_counts=True)) if n == 12 and year in averages]
    if not complete:
        return originals.slice(0, 0).append_column("ratio", pa.array([], pa.float64()))
    ratios = smoothest_ratios(values, years, {year: averages[year] for year in complete})
    return originals.append_column("ratio", pa.array(ratios))


def annual_benchmarking(observations: DataFrame) -> DataFrame:
    """Adjusted series moved to the annual averages that are published for the unadjusted ones.

    Every month gets a ratio.  In each complete year the moved values have the
    published average, and from month to month the ratios change as little as
    possible.  Series without a complete year and its average are left out.
    """
    adjusted = F.col("series_id").startswith(ADJUSTED)
    used = (adjusted & is_month("period")) | (F.col("series_id").startswith(UNADJUSTED) & is_annual("period"))
    months = (normalized_observations(observations).where(used)
              .groupBy(F.expr("substring(series_id, 4)").alias("rest"), "year",
                       F.coalesce(month_number("period"), F.lit(13)).alias("month"))
              .agg(current_value().alias("value")).where(F.col("value") > 0))
    ratios = spread_groups(months, "rest").groupBy("rest").applyInArrow(
        _benchmark, "rest string, year int, month int, value decimal(18,3), ratio double")
    return ratios.select(F.concat(F.lit(ADJUSTED), "rest").alias("series_id"), "year", "month",
                         F.col("value").alias("original"), "ratio",
                         (F.col("value").cast("double") * F.col("ratio")).alias("benchmarked"))


def run_annual_benchmarking(spark: SparkSession, source_dir: str) -> DataFrame:
    return annual_benchmarking(load_observations(spark, source_dir))


# Fewest values in a phase of steady growth, and what each further phase must save in squared residuals.
PHASE_VALUES = 12
PHASE_COST = 0.02
# Most ends of phases whose lines are fitted in one step.
ENDS_AT_ONCE = 64


def fitted_lines(sums: np.ndarray, starts: np.ndarray, ends: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slope and squared residuals of the lines from each start (across) to before each end (down).

    ``sums`` holds, before each position, the totals of 1, x, y, x², xy and y².
    """
    n, sx, sy, sxx, sxy, syy = sums[:, ends, None] - sums[:, None, starts]
    together = sxy - sx * sy / n
    slope = together / (sxx - sx * sx / n)
    return slope, syy - sy * sy / n - slope * together


def cheapest_phases(x: np.ndarray, y: np.ndarray, least: int = PHASE_VALUES,
                    cost: float = PHASE_COST) -> list[tuple[int, int, float]]:
    """First and last position and slope of the phases into which straight lines divide ``y`` best.

    The cheapest division that ends at a value is found from those that end
    earlier; prefix sums give the residuals of every possible last phase.  Two
    bounds leave out lines that cannot matter.  While the residuals of a single
    line stay below the cost of a phase, no division is cheaper.  And once a
    start is dearer than a division that ends later, that later end is the
    better start for everything that leaves it room for a phase.
    """
    x, y = x - x.mean(), y - y.mean()
    sums = np.zeros((6, len(x) + 1))
    sums[:, 1:] = np.cumsum([np.ones_like(x), x, y, x * x, x * y, y * y], axis=1)

    best, opened = np.full(len(x) + 1, np.inf), np.zeros(len(x) + 1, int)
    best[0] = 0
    single = fitted_lines(sums, [0], np.arange(least, len(x) + 1))[1][:, 0]
    settled = least + int(np.argmax(np.append(single, np.inf) >= cost))
    best[least:settled] = single[:settled - least] + cost
    starts = np.arange(settled - least)
    step = min(least, ENDS_AT_ONCE)  # no phase both starts and ends among so few ends
    for first in range(settled, len(x) + 1, step):
        ends = np.arange(first, min(first + step, len(x) + 1))
        starts = np.append(starts, np.arange(first - least, ends[-1] - least + 1))
        with np.errstate(divide="ignore", invalid="ignore"):  # starts too near to an end are left out below
            totals = best[starts] + fitted_lines(sums, starts, ends)[1] + cost
        totals[starts > ends[:, None] - least] = np.inf
        cheapest = totals.argmin(axis=1)
        opened[ends], best[ends] = starts[cheapest], totals[np.arange(len(ends)), cheapest]
        if len(ends) == least:  # so all later ends leave room for a phase from ``first``
            # Starts that are dearer by less than the cost of a phase stay, so rounding drops none that matter.
            starts = starts[(totals[0] <= best[first] + 2 * cost) | (starts > first - least)]
    phases, end = [], len(x) if len(x) >= least else 0
    while end:
        start = opened[end]
        phases.append((int(start), int(end) - 1, float(fitted_lines(sums, [start], [end])[0][0, 0])))
        end = start
    return phases[::-1]


def _phases(months: pa.Table) -> pa.Table:
    """The phases of one series."""
    months = months.sort_by("month_index")
    x = months["month_index"].to_numpy()
    phases = cheapest_phases(x.astype(float), np.log(months["value"].cast(pa.float64()).to_numpy()))
    date = lambda position: int(x[position] // 12 * 100 + x[position] % 12 + 1)
    return pa.table({
        "series_id": pa.array([months["series_id"][0]] * len(phases), pa.string()),
        "first_month": pa.array([date(first) for first, _, _ in phases], pa.int32()),
        "last_month": pa.array([date(last) for _, last, _ in phases], pa.int32()),
        "months": pa.array([last - first + 1 for first, last, _ in phases], pa.int64()),
        "growth": pa.array([expm1(12 * slope) for _, _, slope in phases], pa.float64())})


def structural_breaks(observations: DataFrame) -> DataFrame:
    """Each adjusted series as phases of steady growth, with their yearly rate.

    In a phase the logarithm of the values follows a straight line.  A new phase
    begins where the residuals it saves outweigh its cost.
    """
    months = current_months(observations, f"^{ADJUSTED}").where(F.col("value") > 0)
    return spread_groups(months.select("series_id", "month_index", "value"), "series_id").groupBy("series_id").applyInArrow(
        _phases, "series_id string, first_month int, last_month int, months long, growth double")


def run_structural_breaks(spark: SparkSession, source_dir: str) -> DataFrame:
    return structural_breaks(load_observations(spark, source_dir))
