"""Continuous variants of the counting, routing and loading jobs.

Each job reads its input folder as a Structured Streaming file source and
keeps its progress in a checkpoint folder, so a stopped job restarts where it
left off: rows are neither lost nor counted twice.

* ``observation_counts_stream`` keeps running counts per (year, series) in
  the state store and appends only the groups a micro-batch changed, into an
  ``epoch=<batch>`` folder.  Counts only grow, so the current table is each
  group's largest count; a replayed batch adds copies that the maximum absorbs.
* ``split_monthly_stream`` appends through the file sink, whose commit log
  makes every row land once across restarts.
* ``load_flat_files_stream`` parses each line once and appends it, with
  its outcome (observation, quarantine or header), through one file sink
  partitioned by outcome; the observations and the quarantine are read from
  their partitions through the sink's commit log, so every line lands once.

By default each call processes what has arrived and stops (``availableNow``);
pass ``processing_time`` (for example ``"1 minute"``) to keep running, and get
the running query to await or stop.  The ``run_*`` jobs take a ``state`` folder:
a later call with the same folder goes on where the last one ended.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from laborstat.functions import norm_key
from laborstat.operators import conform
from laborstat.plans.reshape import SPLIT_SCHEMA, split_monthly
from laborstat.session import work_path
from laborstat.sources import table_path
from laborstat.sources.flat_files import (
    OBSERVATION,
    QUARANTINE,
    classify_lines,
    line_outcomes,
    read_outcome,
)
from laborstat.streaming.changes import ChangeSets

_GLOB_CHARS = "*?[{"


def stream_source_path(path: str) -> str:
    """A path the file stream source accepts.

    The source reads folders and globs, not single files.  A table stored as
    one ``.parquet`` file is turned into a glob that matches just that name.
    """
    path = path.rstrip("/")
    if path.endswith(".parquet") and not any(c in path for c in _GLOB_CHARS):
        return f"{path[:-1]}[{path[-1]}]"
    return path


def read_parquet_stream(spark: SparkSession, path: str,
                        max_files_per_trigger: int | None = None) -> DataFrame:
    """Stream the Parquet files at ``path``, with the schema of the files present."""
    present = spark.read.parquet(path)
    name = path.rstrip("/").rsplit("/", 1)[-1]
    if any(file.endswith(f"/{name}") for file in present.inputFiles()):  # a file, not a folder
        path = stream_source_path(path)
    reader = spark.readStream.schema(present.schema)
    if max_files_per_trigger:
        reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
    return reader.parquet(path)


def start_stream(writer, processing_time: str | None) -> StreamingQuery:
    if processing_time:
        return writer.trigger(processingTime=processing_time).start()
    return writer.trigger(availableNow=True).start()


# Files that one micro-batch of a job takes, so a failure repeats a bounded piece of work.
FILES_PER_BATCH = 1000


def _largest_counts(changes: DataFrame) -> DataFrame:
    return changes.groupBy("year", "series_id").agg(F.max("observations").alias("observations"))


def current_counts(spark: SparkSession, output: str) -> DataFrame:
    """The current count table from the change sets below ``output``."""
    counts = ChangeSets(spark, output, _largest_counts).current()
    if counts is None:
        return spark.createDataFrame([], "year int, series_id string, observations long")
    return counts


def observation_counts_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                              processing_time: str | None = None,
                              max_files_per_trigger: int | None = None) -> DataFrame | StreamingQuery:
    """Running row counts per (year, series_id) of observations arriving at ``source``.

    Returns the current count table.  The state holds one row per
    series-year, so it is bounded by the catalogue, not by the rows read, and
    each micro-batch writes only the groups it changed.
    """
    stream = read_parquet_stream(spark, source, max_files_per_trigger)
    counts = (stream.groupBy("year", norm_key("series_id").alias("series_id"))
              .agg(F.count(F.lit(1)).alias("observations")))

    changes = ChangeSets(spark, output, _largest_counts)
    query = start_stream(counts.writeStream.outputMode("update").foreachBatch(changes.append)
                   .option("checkpointLocation", checkpoint), processing_time)
    if processing_time:
        return query
    query.awaitTermination()
    return current_counts(spark, output)


def split_monthly_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                         processing_time: str | None = None,
                         max_files_per_trigger: int | None = None) -> DataFrame | StreamingQuery:
    """Append arriving monthly rows to the monthly table at ``output``; return the table."""
    rows = conform(split_monthly(read_parquet_stream(spark, source, max_files_per_trigger)),
                   SPLIT_SCHEMA)
    query = start_stream(rows.writeStream.format("parquet").option("path", output)
                   .option("checkpointLocation", checkpoint), processing_time)
    if processing_time:
        return query
    query.awaitTermination()
    return spark.read.schema(SPLIT_SCHEMA).parquet(output)


def load_flat_files_stream(spark: SparkSession, source: str, output: str, checkpoint: str,
                           processing_time: str | None = None,
                           max_files_per_trigger: int | None = None) -> DataFrame | StreamingQuery:
    """Parse arriving delivered lines into the line table at ``output``.

    Returns the observations; ``stream_quarantine`` gives the rejected lines.
    """
    lines = read_parquet_stream(spark, source, max_files_per_trigger)
    query = start_stream(line_outcomes(classify_lines(lines)).writeStream.format("parquet")
                   .partitionBy("outcome").option("path", output)
                   .option("checkpointLocation", checkpoint), processing_time)
    if processing_time:
        return query
    query.awaitTermination()
    return stream_observations(spark, output)


def stream_observations(spark: SparkSession, output: str) -> DataFrame:
    """Typed observations written by ``load_flat_files_stream`` at ``output``."""
    return read_outcome(spark, output, OBSERVATION)


def stream_quarantine(spark: SparkSession, output: str) -> DataFrame:
    """Rejected lines, with reasons, written by ``load_flat_files_stream`` at ``output``."""
    return read_outcome(spark, output, QUARANTINE)


def run_observation_counts_stream(spark: SparkSession, source_dir: str, state: str | None = None,
                                  processing_time: str | None = None) -> DataFrame | StreamingQuery:
    """Counts of ``observations``; table and progress lie below ``state`` (default: a new folder)."""
    folder = state or work_path(spark, "counts-stream")
    return observation_counts_stream(
        spark, table_path(source_dir, "observations"), f"{folder}/table", f"{folder}/checkpoint",
        processing_time, FILES_PER_BATCH)


def run_split_monthly_stream(spark: SparkSession, source_dir: str, state: str | None = None,
                             processing_time: str | None = None) -> DataFrame | StreamingQuery:
    """Monthly rows of ``observations``; table and progress lie below ``state``."""
    folder = state or work_path(spark, "monthly-stream")
    return split_monthly_stream(
        spark, table_path(source_dir, "observations"), f"{folder}/table", f"{folder}/checkpoint",
        processing_time, FILES_PER_BATCH)


def run_load_flat_files_stream(spark: SparkSession, source_dir: str, state: str | None = None,
                               processing_time: str | None = None) -> DataFrame | StreamingQuery:
    """Typed rows of ``release_lines``; table and progress lie below ``state``."""
    folder = state or work_path(spark, "loaded-stream")
    return load_flat_files_stream(
        spark, table_path(source_dir, "release_lines"), f"{folder}/table", f"{folder}/checkpoint",
        processing_time, FILES_PER_BATCH)
