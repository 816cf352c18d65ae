"""What lies behind a total: how many industries grow, and what moves average earnings.

Both jobs look at the industries at the bottom of the outline, so that no job
counts twice.  Their series are told by their ids and reduced to one value a
month first; the industries join those few rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from laborstat.functions import double_ratio, series_id_parts
from laborstat.operators import broadcast_if_small, current_months
from laborstat.plans.common import MONTHS_CTE, OBS_CTE, load_observations
from laborstat.plans.industries import EMPLOYMENT_IDS, lowest_industries
from laborstat.sources import read_table

# Calendar months over which growth is measured.
SPANS = (1, 3, 6, 12)
EMPLOYEES, EARNINGS = 1, 11


def _of_lowest_industries(observations: DataFrame, industries: DataFrame, ids: str) -> DataFrame:
    """Monthly values of the series that match ``ids``, with their codes, for the lowest industries."""
    parts = series_id_parts("series_id")
    return (current_months(observations, ids)
            .select("year", "month", "month_index", "value", parts["industry_code"].alias("industry_code"),
                    parts["data_type_code"].alias("data_type_code"))
            .join(broadcast_if_small(lowest_industries(industries), bound=industries), "industry_code"))


def diffusion_index(observations: DataFrame, industries: DataFrame) -> DataFrame:
    """The percentage of industries that add jobs, over one, three, six and twelve months.

    An industry without change counts half.
    """
    by_month = Window.partitionBy("industry_code").orderBy("month_index")
    earlier = F.array(*[
        F.struct(F.lit(span).alias("span"), F.max("value").over(by_month.rangeBetween(-span, -span)).alias("before"))
        for span in SPANS])
    count = lambda condition: F.count_if(condition)
    value, before = F.col("value"), F.col("before")
    return (_of_lowest_industries(observations, industries, EMPLOYMENT_IDS)
            .withColumn("earlier", earlier).select("year", "month", "value", F.inline("earlier"))
            .where(before.isNotNull()).groupBy("year", "month", "span")
            .agg(F.count(F.lit(1)).alias("industries"), count(value > before).alias("rising"),
                 count(value == before).alias("unchanged"), count(value < before).alias("falling"))
            .withColumn("index", 100 * (F.col("rising") + F.col("unchanged") / 2) / F.col("industries")))


def run_diffusion_index(spark: SparkSession, source_dir: str) -> DataFrame:
    return diffusion_index(load_observations(spark, source_dir), read_table(spark, source_dir, "industries"))


_LOWEST_CTE = """lowest AS (
    SELECT lpad(CAST(industry_code AS VARCHAR), 8, '0') AS code FROM (
        SELECT industry_code, display_level,
               lead(display_level) OVER (ORDER BY sort_sequence, industry_code) AS next_level FROM industries)
    WHERE next_level IS NULL OR next_level <= display_level
)"""

DIFFUSION_INDEX_SQL = f"""WITH {OBS_CTE}, {MONTHS_CTE}, {_LOWEST_CTE}
SELECT m.year, m.month, span, count(*) AS industries, count(*) FILTER (WHERE m.value > b.value) AS rising,
       count(*) FILTER (WHERE m.value = b.value) AS unchanged,
       count(*) FILTER (WHERE m.value < b.value) AS falling,
       100 * avg(CASE WHEN m.value > b.value THEN 1 WHEN m.value = b.value THEN 0.5 ELSE 0 END) AS index
FROM lowest JOIN months m ON m.series_id = 'CES' || code || '01'
CROSS JOIN (SELECT CAST(unnest([1, 3, 6, 12]) AS INTEGER) AS span)
JOIN months b ON b.series_id = m.series_id AND b.month_index = m.month_index - span
GROUP BY m.year, m.month, span"""


def earnings_mix_effect(observations: DataFrame, industries: DataFrame) -> DataFrame:
    """Yearly change in average weekly earnings, split into changes in pay and shifts of jobs.

    Shares need the month's total of employees.  Multiplied out, both effects
    follow from sums that do not, so one aggregate gives them, from exact
    products.
    """
    of_type = lambda code: F.max(F.when(F.col("data_type_code") == code, F.col("value")))
    year_ago = Window.partitionBy("industry_code").orderBy("month_index").rangeBetween(-12, -12)
    both = (_of_lowest_industries(observations, industries, "^CES[0-9]{8}(01|11)$")
            .groupBy("industry_code", "year", "month", "month_index")
            .agg(of_type(EMPLOYEES).alias("jobs"), of_type(EARNINGS).alias("pay"))
            .where((F.col("jobs") > 0) & F.col("pay").isNotNull())
            .withColumns({"jobs_before": F.max("jobs").over(year_ago), "pay_before": F.max("pay").over(year_ago)})
            .where(F.col("jobs_before").isNotNull()))
    total = lambda jobs, pay: F.sum(F.col(jobs) * F.col(pay))
    sums = both.groupBy("year", "month").agg(
        F.count(F.lit(1)).alias("industries"), F.sum("jobs").alias("jobs"), F.sum("jobs_before").alias("jobs_before"),
        total("jobs", "pay").alias("now"), total("jobs_before", "pay_before").alias("before"),
        total("jobs", "pay_before").alias("old_pay"), total("jobs_before", "pay").alias("new_pay"))
    # Mean earnings with either year's jobs at either year's pay.
    now, old_pay = double_ratio("now", "jobs"), double_ratio("old_pay", "jobs")
    before, new_pay = double_ratio("before", "jobs_before"), double_ratio("new_pay", "jobs_before")
    return sums.select(
        "year", "month", "industries", now.alias("earnings"), before.alias("earnings_before"),
        ((now - old_pay + new_pay - before) / 2).alias("pay_effect"),
        ((now - new_pay + old_pay - before) / 2).alias("mix_effect"))


def run_earnings_mix_effect(spark: SparkSession, source_dir: str) -> DataFrame:
    return earnings_mix_effect(load_observations(spark, source_dir), read_table(spark, source_dir, "industries"))


EARNINGS_MIX_EFFECT_SQL = f"""WITH {OBS_CTE}, {MONTHS_CTE}, {_LOWEST_CTE},
paid AS (
    SELECT code, j.year, j.month, j.month_index, CAST(j.value AS DOUBLE) AS jobs, CAST(p.value AS DOUBLE) AS pay
    FROM lowest JOIN months j ON j.series_id = 'CES' || code || '01' AND j.value > 0
    JOIN months p ON p.series_id = 'CES' || code || '11' AND p.month_index = j.month_index
), shares AS (
    SELECT n.year, n.month, n.pay, b.pay AS pay_before,
           n.jobs / sum(n.jobs) OVER m AS share, b.jobs / sum(b.jobs) OVER m AS share_before
    FROM paid n JOIN paid b ON b.code = n.code AND b.month_index = n.month_index - 12
    WINDOW m AS (PARTITION BY n.year, n.month)
)
SELECT year, month, count(*) AS industries, sum(share * pay) AS earnings,
       sum(share_before * pay_before) AS earnings_before,
       sum((pay - pay_before) * (share + share_before) / 2) AS pay_effect,
       sum((share - share_before) * (pay + pay_before) / 2) AS mix_effect
FROM shares GROUP BY year, month"""
