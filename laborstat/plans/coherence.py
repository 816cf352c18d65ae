"""Employment forecasts that add up along the industry list.

Industries are forecast one by one, so a total and its parts disagree.  Here all
forecasts move a little until each industry equals the industries below it plus
its unlisted part, that is, the jobs which no industry below it accounts for.
Forecasts that proved good in the past move least.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborstat.functions import series_id_parts
from laborstat.operators import current_months
from laborstat.plans.common import load_observations
from laborstat.plans.industries import EMPLOYMENT_IDS, industry_parents
from laborstat.plans.outline import descendants
from laborstat.plans.review import FORECAST_VALUES, forecast_months
from laborstat.session import work_path
from laborstat.sources import read_table

# Smallest error assumed of a forecast: the unit in which employment is published.
SMALLEST_ERROR = 0.1
# Marks the ids under which the unlisted parts are forecast.
UNLISTED = "unlisted "


def _stored(df: DataFrame, name: str) -> DataFrame:
    path = work_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.parquet(path)


def _up_to_common_end(months: DataFrame) -> DataFrame:
    """Values up to the month with which most series end, of the series that have one for it.

    Discontinued series drop out, and a total that is published a month before
    its parts is cut to the same month as they are.
    """
    ends = months.groupBy("industry_code").agg(F.max("month_index").alias("end")).groupBy("end").count()
    common = ends.agg(F.max(F.struct("count", "end"))["end"]).first()[0]
    until = months.where(F.col("month_index") <= F.lit(common))
    running = (until.groupBy("industry_code")
               .agg(F.max("month_index").alias("end"), F.count(F.lit(1)).alias("n"))
               .where((F.col("end") == F.lit(common)) & (F.col("n") >= FORECAST_VALUES)))
    return until.join(running.select("industry_code"), "industry_code")


def _unlisted_parts(months: DataFrame, tree: DataFrame) -> DataFrame:
    """What each industry has beyond those below it, in months for which all of them have a value."""
    uses = F.array(F.struct(F.col("industry_code").alias("code"), F.lit(False).alias("is_child")),
                   F.struct(F.col("parent_code").alias("code"), F.lit(True).alias("is_child")))
    children = (tree.where(F.col("parent_code").isNotNull())
                .groupBy(F.col("parent_code").alias("code")).agg(F.count(F.lit(1)).alias("children")))
    own = F.max(F.when(~F.col("is_child"), F.col("value")))
    return (months.join(tree.select("industry_code", "parent_code"), "industry_code")
            .select("year", "month", "month_index", "value", F.inline(uses))
            .groupBy("code", "year", "month", "month_index")
            .agg((own - F.sum(F.when(F.col("is_child"), F.col("value")))).alias("value"),
                 F.count_if("is_child").alias("reporting"))
            .join(children, "code")
            .where(F.col("value").isNotNull() & (F.col("reporting") == F.col("children")))
            .select(F.concat(F.lit(UNLISTED), "code").alias("series_id"),
                    "year", "month", "month_index", "value"))


def _forecasts(values: DataFrame) -> DataFrame:
    """Each series' coming months, with the mean squared error of its test as ``variance``."""
    rows = forecast_months(values)
    miss = F.col("forecast") - F.col("actual").cast("double")
    month = F.struct("year", "month", "forecast")
    return (rows.groupBy("series_id")
            .agg(F.avg(F.when(F.col("is_test"), miss * miss)).alias("variance"),
                 F.collect_list(F.when(~F.col("is_test"), month)).alias("months"))
            .select("series_id", "variance", F.inline("months")))


def add_up(nodes: DataFrame, paths: DataFrame) -> DataFrame:
    """The least-squares forecasts in which every total equals the sum of its parts.

    ``nodes`` has, per ``industry_code``, ``year`` and ``month``: ``parent_code``
    and ``depth`` (NULL and 0 at the top), ``forecast`` and ``variance``, and the same of
    the unlisted part as ``rest`` and ``rest_variance`` (NULL: nothing is known of
    it).  ``paths`` has every ``industry_code`` with each ``descendant_code``.

    One pass up joins each forecast with the sum of those below it, by their
    variances.  It takes a stored step for each level of the list, however many
    industries or months there are.  On the way down a part takes its share of
    what its total has gained: a line in the total's value.  These lines are
    applied in turn along the path from the top, in one aggregate.
    """
    spark = nodes.sparkSession
    keys = ["industry_code", "year", "month"]
    deepest = nodes.agg(F.max("depth")).first()[0] or 0
    below = nodes.where(F.lit(False)).withColumns({"mean": F.col("forecast"), "spread": F.col("variance")})
    folders = []
    for depth in range(deepest, -1, -1):
        sums = (below.groupBy(F.col("parent_code").alias("industry_code"), "year", "month")
                .agg(F.sum("mean").alias("parts"), F.sum("spread").alias("parts_spread")))
        known = F.col("rest").isNotNull()
        own, parts = 1 / F.col("variance"), F.when(known, 1 / F.col("parts_spread")).otherwise(0.0)
        level = (nodes.where(F.col("depth") == depth).join(sums, keys, "left")
                 .withColumns({"parts": F.col("parts") + F.coalesce("rest", F.lit(0.0)),
                               "parts_spread": F.col("parts_spread") + F.coalesce("rest_variance", F.lit(0.0))})
                 .withColumn("pull", F.when(F.col("parts").isNotNull(), parts))
                 .withColumns({
                     "spread": 1 / (own + F.coalesce("pull", F.lit(0.0))),
                     "mean": F.coalesce((F.col("forecast") * own + F.col("parts") * F.col("pull"))
                                        / (own + F.col("pull")), "forecast")}))
        folders.append(work_path(spark, "forecast-level"))
        level.write.parquet(folders[-1])
        below = spark.read.parquet(folders[-1])
    joined = spark.read.parquet(*folders)
    totals = joined.select(F.col("industry_code").alias("parent_code"), "year", "month",
                           F.col("parts").alias("total_parts"), F.col("pull").alias("total_pull"))
    share = F.coalesce(F.col("spread") * F.col("total_pull"), F.lit(0.0))
    lines = (joined.join(totals, ["parent_code", "year", "month"], "left")
             .select(*keys, F.struct("depth", share.alias("share"), (
                 F.col("mean") - share * F.coalesce("total_parts", F.lit(0.0))).alias("base")).alias("line")))
    itself = nodes.select("industry_code", F.col("industry_code").alias("descendant_code")).distinct()
    along = paths.select("industry_code", "descendant_code").union(itself)
    final = F.aggregate(F.array_sort(F.collect_list("line")), F.lit(0.0),
                        lambda total, line: line["share"] * total + line["base"])
    return (lines.join(along, "industry_code")
            .groupBy(F.col("descendant_code").alias("industry_code"), "year", "month")
            .agg(final.alias("reconciled"))
            .join(nodes, keys))


def reconciled_forecasts(observations: DataFrame, industries: DataFrame) -> DataFrame:
    """Employment of each industry in the next twelve months, so that totals equal their parts.

    ``forecast`` is made from the industry's own series, ``reconciled`` fits the
    others: it equals ``parts``, the sum over the industries below, plus
    ``unlisted``.  Both are NULL for industries with none below.  An industry
    without a forecast is passed over, and those below it count for the next one
    above.  Where an unlisted part is known for too few months to be forecast, it
    takes up the whole difference.  Industries missing from the list are left out.
    """
    spark = observations.sparkSession
    months = _stored(current_months(observations, EMPLOYMENT_IDS).withColumn(
        "industry_code", series_id_parts("series_id")["industry_code"].cast("long")), "employment")
    months = _up_to_common_end(months)
    listed = industries.select(F.col("industry_code").cast("long").alias("industry_code"), "industry_name")
    forecast_codes = _stored(months.select("industry_code").distinct().join(listed, "industry_code"), "forecast")
    codes = forecast_codes.select("industry_code")
    paths = descendants(industry_parents(industries)).join(codes, "industry_code").join(
        codes.withColumnRenamed("industry_code", "descendant_code"), "descendant_code")
    above = paths.groupBy(F.col("descendant_code").alias("industry_code")).agg(
        F.min_by("industry_code", "steps").alias("parent_code"), F.count(F.lit(1)).alias("depth"))
    tree = codes.join(above, "industry_code", "left").fillna(0, ["depth"])

    values = months.select("series_id", "year", "month", "month_index", "value")
    forecasts = _stored(_forecasts(values.unionByName(_unlisted_parts(months, tree))), "forecasts")
    is_rest = F.col("series_id").startswith(UNLISTED)
    rests = forecasts.where(is_rest).select(
        F.substring_index("series_id", " ", -1).cast("long").alias("industry_code"), "year", "month",
        F.col("forecast").alias("rest"), F.col("variance").alias("rest_variance"))
    nodes = (forecasts.where(~is_rest)
             .withColumn("industry_code", series_id_parts("series_id")["industry_code"].cast("long"))
             .withColumn("variance", F.greatest("variance", F.lit(SMALLEST_ERROR ** 2)))
             .join(tree, "industry_code").join(rests, ["industry_code", "year", "month"], "left")
             .drop("series_id"))
    result = _stored(add_up(_stored(nodes, "nodes"), paths), "reconciled")
    parts = (result.where(F.col("parent_code").isNotNull())
             .groupBy(F.col("parent_code").alias("industry_code"), "year", "month")
             .agg(F.sum("reconciled").alias("parts")))
    return (result.join(parts, ["industry_code", "year", "month"], "left").join(forecast_codes, "industry_code")
            .select("industry_code", "industry_name", "parent_code", "year", "month", "forecast",
                    "reconciled", "parts", (F.col("reconciled") - F.col("parts")).alias("unlisted")))


def run_reconciled_forecasts(spark: SparkSession, source_dir: str) -> DataFrame:
    return reconciled_forecasts(load_observations(spark, source_dir),
                                read_table(spark, source_dir, "industries"))
