"""Structured Streaming jobs: running counts, monthly routing, delivered-file loading, alerts."""

from laborstat.streaming.jobs import (
    current_counts,
    load_flat_files_stream,
    observation_counts_stream,
    read_parquet_stream,
    split_monthly_stream,
    stream_observations,
    stream_quarantine,
    stream_source_path,
)

__all__ = [
    "current_counts", "load_flat_files_stream", "observation_counts_stream",
    "read_parquet_stream", "split_monthly_stream", "stream_observations", "stream_quarantine",
    "stream_source_path",
]
