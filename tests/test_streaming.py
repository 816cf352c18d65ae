"""Streaming jobs: results equal the batch jobs, and a restart neither loses nor repeats rows."""

from __future__ import annotations

import tempfile

from builders import observations

from laborstat.plans.coverage import observation_counts
from laborstat.plans.loading import load_flat_files
from laborstat.plans.reshape import split_monthly
from laborstat.sources import read_table
from laborstat.streaming import (
    load_flat_files_stream,
    observation_counts_stream,
    split_monthly_stream,
    stream_quarantine,
    stream_source_path,
)
from laborstat.streaming.jobs import run_observation_counts_stream, run_split_monthly_stream


def counts_of(df):
    return sorted((r["year"], r["series_id"], r["observations"]) for r in df.collect())


def test_single_file_becomes_a_glob():
    assert stream_source_path("/d/observations.parquet") == "/d/observations.parque[t]"
    assert stream_source_path("/d/landing/") == "/d/landing"
    assert stream_source_path("/d/*.parquet") == "/d/*.parquet"


def test_counts_survive_a_restart(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    landing, out, ckpt = f"{work}/landing", f"{work}/out", f"{work}/ckpt"
    first = observations(spark, [("A", 2000, "M01", 1), ("A ", 2000, "M02", 2), ("B", 2000, "M01", 3)])
    second = observations(spark, [("A", 2000, "M03", 1), ("B", 2001, "M01", 3)])
    first.write.parquet(f"{landing}/part=1")
    result = observation_counts_stream(spark, landing, out, ckpt, max_files_per_trigger=1)
    assert counts_of(result) == counts_of(observation_counts(first))
    # a second run on the same checkpoint after more data arrives
    second.write.parquet(f"{landing}/part=2")
    result = observation_counts_stream(spark, landing, out, ckpt, max_files_per_trigger=1)
    assert counts_of(result) == counts_of(observation_counts(first.unionByName(second)))
    # a run with nothing new changes nothing
    result = observation_counts_stream(spark, landing, out, ckpt)
    assert counts_of(result) == counts_of(observation_counts(first.unionByName(second)))


def test_monthly_stream_writes_each_row_once(spark):
    work = tempfile.mkdtemp(prefix="stream-")
    landing, out, ckpt = f"{work}/landing", f"{work}/out", f"{work}/ckpt"
    first = observations(spark, [("A", 2000, "M01", 1.5), ("A", 2000, "M13", 2), ("A", 2000, None, 3)])
    second = observations(spark, [("A", 2000, "M01", 1.5), ("B", 2000, "m02", 4)])
    first.write.parquet(f"{landing}/part=1")
    split_monthly_stream(spark, landing, out, ckpt)
    second.write.parquet(f"{landing}/part=2")
    split_monthly_stream(spark, landing, out, ckpt)
    result = split_monthly_stream(spark, landing, out, ckpt)
    expected = split_monthly(first.unionByName(second))
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, expected.collect()))


def test_loading_stream_equals_batch(spark, small_dir):
    work = tempfile.mkdtemp(prefix="stream-")
    lines = read_table(spark, small_dir, "release_lines")
    result = load_flat_files_stream(spark, f"{small_dir}/release_lines.parquet",
                                    f"{work}/out", f"{work}/ckpt")
    assert sorted(map(tuple, result.collect())) == sorted(map(tuple, load_flat_files(lines).collect()))
    again = load_flat_files_stream(spark, f"{small_dir}/release_lines.parquet",
                                   f"{work}/out", f"{work}/ckpt")
    assert again.count() == result.count()
    quarantine = stream_quarantine(spark, f"{work}/out")
    bad_headers = quarantine.where("reason = 'bad header'").count()
    good_headers = lines.where("line_no = 1").count() - bad_headers
    # every line is an observation, a quarantined line or a good header
    assert result.count() + quarantine.count() + good_headers == lines.count()


def test_job_resumes_from_its_state_folder(spark):
    source, state = (tempfile.mkdtemp(prefix="stream-") for _ in range(2))
    first = observations(spark, [("A", 2000, "M01", 1), ("B", 2000, "M01", 3)])
    second = observations(spark, [("A", 2000, "M03", 1)])
    first.write.parquet(f"{source}/observations.parquet/part=1")
    run_observation_counts_stream(spark, source, state)
    second.write.parquet(f"{source}/observations.parquet/part=2")
    result = run_observation_counts_stream(spark, source, state)
    assert counts_of(result) == counts_of(observation_counts(first.unionByName(second)))


def test_continuous_mode_returns_the_running_query(spark, small_dir):
    state = tempfile.mkdtemp(prefix="stream-")
    query = run_split_monthly_stream(spark, small_dir, state, processing_time="1 second")
    try:
        query.processAllAvailable()
        assert query.isActive
    finally:
        query.stop()
    expected = split_monthly(read_table(spark, small_dir, "observations")).count()
    assert run_split_monthly_stream(spark, small_dir, state).count() == expected
