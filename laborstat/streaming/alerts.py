"""Alerts for series that have stopped arriving.

Deliveries may arrive in any order.  A micro-batch keeps the first and last
delivery of each series in every span of 45 days: no silence fits inside such a
span, so nothing else is needed, and the spans of all batches merge by minimum
and maximum.  After each batch the silences that follow from them are held
against the alerts raised so far, and only the differences are logged: new
alerts, ended silences, and alerts that a late row has disproved.  A batch that
runs again therefore logs only what is still missing.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laborstat.functions import norm_key
from laborstat.plans.common import OBS_CTE
from laborstat.session import work_path
from laborstat.sources import table_path
from laborstat.streaming.changes import ChangeSets
from laborstat.streaming.jobs import FILES_PER_BATCH, read_parquet_stream, start_stream

SILENCE_DAYS = 45
_SILENCE = SILENCE_DAYS * 86_400_000_000  # microseconds


def delivery_spans(observations: DataFrame) -> DataFrame:
    """First and last delivery of each series in every span of 45 days."""
    return (observations.where(F.col("loaded_at").isNotNull())
            .groupBy(norm_key("series_id").alias("series_id"),
                     F.floor(F.unix_micros("loaded_at") / _SILENCE).alias("span"))
            .agg(F.min("loaded_at").alias("first"), F.max("loaded_at").alias("last")))


def merged_spans(spans: DataFrame) -> DataFrame:
    """Spans of several batches put together, all those of a series in one place.

    The calendar bounds how many spans a series has.
    """
    return spans.repartition("series_id").groupBy("series_id", "span").agg(F.min("first").alias("first"), F.max("last").alias("last"))


def silences(spans: DataFrame) -> DataFrame:
    """Every time that a series did not arrive for more than 45 days.

    ``next_delivery`` is NULL while the silence lasts, measured up to the latest
    delivery of any series.
    """
    following = F.lead("first").over(Window.partitionBy("series_id").orderBy("span"))
    end = F.coalesce("next_delivery", "latest")
    return (spans.withColumn("next_delivery", following)
            .join(F.broadcast(spans.agg(F.max(F.greatest("first", "last")).alias("latest"))))
            .where(F.unix_micros(end) - F.unix_micros("last") > _SILENCE)
            .select("series_id", F.col("last").alias("last_delivery"), "next_delivery"))


_ALERT = ("series_id", "last_delivery")


def _latest_news(log: DataFrame) -> DataFrame:
    """What was logged last about each alert."""
    news = F.max(F.struct("batch", "stands", "next_delivery")).alias("news")
    return log.groupBy(*_ALERT).agg(news).select(*_ALERT, "news.*")


def _news(now: DataFrame, known: DataFrame | None, batch: int) -> DataFrame:
    """Alerts that are new, have changed or no longer hold."""
    now = now.withColumn("stands", F.lit(True))
    if known is not None:
        before = known.select(*_ALERT, F.col("stands").alias("stood"), F.col("next_delivery").alias("known_next"))
        now = (now.join(before, list(_ALERT), "full")
               .withColumn("stands", F.coalesce("stands", F.lit(False)))
               .where(~F.col("stands").eqNullSafe(F.col("stood"))
                      | ~F.col("next_delivery").eqNullSafe(F.col("known_next")) & F.col("stands")))
    return now.select(*_ALERT, "next_delivery", "stands", F.lit(batch).cast("bigint").alias("batch"))


def late_release_alerts(spark: SparkSession, source: str, output: str, checkpoint: str,
                        processing_time: str | None = None,
                        max_files_per_trigger: int | None = None) -> DataFrame | StreamingQuery:
    """Watch observations arriving at ``source`` and log alerts below ``output``.

    Returns the alerts that stand, or the running query if ``processing_time``
    is given.
    """
    spans = ChangeSets(spark, f"{output}/spans", merged_spans)
    log = ChangeSets(spark, f"{output}/alerts", _latest_news)

    def watch(batch: DataFrame, epoch: int) -> None:
        spans.append(delivery_spans(batch), epoch)
        log.append(_news(silences(spans.current()), log.current(), epoch), epoch)

    query = start_stream(read_parquet_stream(spark, source, max_files_per_trigger).writeStream
                         .foreachBatch(watch).option("checkpointLocation", checkpoint), processing_time)
    if processing_time:
        return query
    query.awaitTermination()
    return standing_alerts(spark, output)


def standing_alerts(spark: SparkSession, output: str) -> DataFrame:
    """The alerts below ``output`` that hold after all that has arrived."""
    alerts = ChangeSets(spark, f"{output}/alerts", _latest_news).current()
    if alerts is None:
        return spark.createDataFrame([], "series_id string, last_delivery timestamp, next_delivery timestamp")
    return alerts.where("stands").select("series_id", "last_delivery", "next_delivery")


def run_late_release_alerts(spark: SparkSession, source_dir: str, state: str | None = None,
                            processing_time: str | None = None) -> DataFrame | StreamingQuery:
    """Alerts for ``observations``; log and progress lie below ``state`` (default: a new folder)."""
    folder = state or work_path(spark, "alerts-stream")
    return late_release_alerts(spark, table_path(source_dir, "observations"), f"{folder}/table",
                               f"{folder}/checkpoint", processing_time, FILES_PER_BATCH)


LATE_RELEASE_ALERTS_SQL = f"""WITH {OBS_CTE},
deliveries AS (
    SELECT series_id, loaded_at, lead(loaded_at) OVER (PARTITION BY series_id ORDER BY loaded_at) AS next
    FROM (SELECT DISTINCT series_id, loaded_at FROM obs WHERE loaded_at IS NOT NULL)
)
SELECT series_id, loaded_at AS last_delivery, next AS next_delivery FROM deliveries
WHERE coalesce(next, (SELECT max(loaded_at) FROM obs)) > loaded_at + INTERVAL {SILENCE_DAYS} DAY"""
