"""Alerts of silent series, and the change sets behind them, on made-up deliveries."""

from __future__ import annotations

import datetime as dt
import random
import tempfile

import pytest

from builders import T0, observations
from conftest import assert_same_rows
from laborstat.streaming import alerts
from laborstat.streaming.alerts import late_release_alerts, run_late_release_alerts
from laborstat.streaming.changes import ChangeSets


def deliveries(spark, rows):
    """One observation per (series, day of delivery)."""
    return observations(spark, [(sid, 2020, "M01", 1, None, T0 + dt.timedelta(days=day)) for sid, day in rows])


def expected(rows) -> list[tuple]:
    days, latest, found = {}, max(day for _, day in rows), []
    for sid, day in rows:
        days.setdefault(sid.strip().upper(), set()).add(day)
    for sid, seen in days.items():
        ordered = sorted(seen)
        for day, after in zip(ordered, [*ordered[1:], None]):
            if (latest if after is None else after) - day > 45:
                found.append((sid, day, after))
    return sorted(found, key=str)


def by_day(alerts) -> list[tuple]:
    day = lambda moment: None if moment is None else (moment - T0) / dt.timedelta(days=1)
    return sorted(((sid, day(a), day(b)) for sid, a, b in alerts), key=str)


class Watched:
    """A stream that is started anew for every delivery."""

    def __init__(self, spark):
        self.spark, self.folder = spark, tempfile.mkdtemp(prefix="alerts-")
        self.parts = 0

    def deliver(self, rows) -> None:
        deliveries(self.spark, rows).write.parquet(f"{self.folder}/in/part={self.parts}")
        self.parts += 1

    def run(self):
        return late_release_alerts(self.spark, f"{self.folder}/in", f"{self.folder}/out",
                                   f"{self.folder}/checkpoint").collect()

    def log(self) -> list[tuple]:
        rows = self.spark.read.parquet(f"{self.folder}/out/alerts").collect()
        return [(r.epoch, r.series_id, r.stands) for r in sorted(rows, key=lambda r: (r.epoch, r.series_id))]


@pytest.mark.parametrize("folder", ["small_dir", "odd_dir"])
def test_alerts_match_sql(spark, request, folder):
    source = request.getfixturevalue(folder)
    assert_same_rows(run_late_release_alerts(spark, source), source, alerts.LATE_RELEASE_ALERTS_SQL)


def test_alerts_in_any_order_of_arrival(spark):
    rng = random.Random(2)
    rows = [(rng.choice(["A", " a", "B", "C"]), rng.randrange(0, 900) * 0.5) for _ in range(40)] + [("D", 0), ("D", 45)]
    stream = Watched(spark)
    for low in range(0, len(rows), 14):
        stream.deliver(rows[low:low + 14])
        assert by_day(stream.run()) == expected(rows[:low + 14])


def test_alerts_are_logged_once_and_withdrawn_when_disproved(spark):
    stream = Watched(spark)
    stream.deliver([("A", 0), ("B", 60)])
    stream.run()
    assert stream.log() == [(0, "A", True)]
    stream.deliver([("B", 61)])
    stream.run()
    stream.deliver([("A", 40)])  # late
    assert stream.run() == []
    assert stream.log() == [(0, "A", True), (2, "A", False)]


def test_batch_that_failed_half_way_is_completed(spark, monkeypatch):
    stream = Watched(spark)
    stream.deliver([("A", 0), ("B", 60)])
    news = alerts._news

    def fail(*_):
        raise RuntimeError("made up for the test")

    monkeypatch.setattr(alerts, "_news", fail)
    with pytest.raises(Exception, match="made up for the test"):
        stream.run()
    monkeypatch.setattr(alerts, "_news", news)
    assert by_day(stream.run()) == [("A", 0, None)]
    assert stream.log() == [(0, "A", True)]


def test_only_newer_changes_are_read_after_a_merge(spark):
    folder = tempfile.mkdtemp(prefix="changes-")
    largest = lambda changes: changes.groupBy("k").agg({"v": "max"}).withColumnRenamed("max(v)", "v")
    table = ChangeSets(spark, f"{folder}/t", largest, batches_to_merge=2)
    assert table.current() is None
    for epoch, v in enumerate([5, 3, 4]):
        table.append(spark.createDataFrame([(1, v), (epoch + 10, v)], "k int, v int"), epoch)
    table.append(spark.createDataFrame([(1, 4)], "k int, v int"), 2)  # a batch that ran again
    merged, newer = table.parts()
    assert sorted(map(tuple, merged.collect())) == [(1, 5), (10, 5), (11, 3)]
    assert sorted(map(tuple, newer.collect())) == [(1, 4), (1, 4), (12, 4)]
    assert sorted(map(tuple, table.current().collect())) == [(1, 5), (10, 5), (11, 3), (12, 4)]
