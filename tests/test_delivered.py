"""Raw tab-separated delivered files read back into typed tables."""

from __future__ import annotations

import os
import tempfile

import pytest

from laborstat.operators.broadcast import MAX_ROWS_KEY
from laborstat.plans.loading import load_delivered_files, load_flat_files
from laborstat.sources import read_table
from laborstat.sources.delivered import delivered_schema, read_delivered


def write_padded(df, path: str) -> None:
    """Write ``df`` as a padded, tab-separated text file with a header line."""
    rows = df.collect()
    with open(path, "w", encoding="utf-8") as out:
        out.write("\t".join(f"{c:<12}" for c in df.columns) + "\n")
        for r in rows:
            out.write("\t".join("" if v is None else f" {v} " for v in r) + "\n")


def test_lookups_round_trip(spark, small_dir):
    folder = tempfile.mkdtemp(prefix="delivered-")
    for name in ("industries", "supersectors", "data_types", "seasonals", "periods", "series"):
        original = read_table(spark, small_dir, name).select(*delivered_schema(name).fieldNames())
        path = os.path.join(folder, f"{name}.txt")
        write_padded(original, path)
        back = read_delivered(spark, path, name)
        assert back.schema.simpleString() == delivered_schema(name).simpleString()
        def trimmed(rows):
            return sorted(tuple(v.strip() if isinstance(v, str) else v for v in r) for r in rows)
        assert trimmed(back.collect()) == trimmed(original.collect())


def test_bad_fields_become_null_and_are_kept(spark):
    folder = tempfile.mkdtemp(prefix="delivered-")
    path = os.path.join(folder, "obs.txt")
    # made-up delivered lines, the second with a value that is not a number
    with open(path, "w", encoding="utf-8") as out:
        out.write("series_id        \tyear\tperiod\t       value\tfootnote_codes\n")
        out.write("CES3000629910    \t2026\tM06\t        50.2\t\n")
        out.write("CES3000629910    \t2026\tM07\t           -\t\n")
    rows = read_delivered(spark, path, "observations", keep_corrupt=True).collect()
    assert [(r["series_id"], r["period"], r["value"] is None, r["_corrupt_record"] is None)
            for r in rows] == [("CES3000629910", "M06", False, True),
                               ("CES3000629910", "M07", True, False)]


def write_lines(folder: str, lines) -> None:
    """Write ``(file_name, line_no, line)`` rows as text files, one per name, in line order."""
    by_file: dict[str, list] = {}
    for name, no, line in lines:
        by_file.setdefault(name, []).append((no, line))
    for name, rows in by_file.items():
        with open(os.path.join(folder, name), "w", encoding="utf-8", newline="") as out:
            out.write("".join(f"{line}\n" for _, line in sorted(rows)))


def small_splits(spark, max_rows: str):
    """Session settings that cut files into splits of about 1 kB, and a broadcast bound."""
    keys = {"spark.sql.files.maxPartitionBytes": "1024", "spark.sql.files.openCostInBytes": "64",
            MAX_ROWS_KEY: max_rows}
    saved = {k: spark.conf.get(k, None) for k in keys}
    for k, v in keys.items():
        spark.conf.set(k, v)
    return saved


def restore(spark, saved) -> None:
    for k, v in saved.items():
        if v is None:
            spark.conf.unset(k)
        else:
            spark.conf.set(k, v)


def test_raw_files_load_like_their_lines(spark):
    folder = tempfile.mkdtemp(prefix="raw-")
    # made-up delivered files: a CRLF line, a blank line, a bad value and a bad header
    header = "series_id        \tyear\tperiod\t       value\tfootnote_codes"
    files = {
        "a.release": [header, "CES3000629910    \t2026\tM06\t        50.2\t",
                      "CES3000629910    \t2026\tM07\t        51.0\tP\r", "",
                      "CES3000629910    \t2026\tM08\t           -\t"]
                     + [f"CES0000000001    \t2020\tM{m:02d}\t   {100 + m}.5\t"
                        for m in range(1, 13)],
        "b.release": ["series\tyear", "CES0000000001    \t2021\tM01\t       1.0\t"],
    }
    lines = [(name, i + 1, line) for name, rows in files.items() for i, line in enumerate(rows)]
    write_lines(folder, lines)
    saved = small_splits(spark, "200000")
    try:
        got = load_delivered_files(spark, folder, f"{tempfile.mkdtemp(prefix='loaded-')}/lines")
        rows = sorted(tuple(r) for r in got.collect())
    finally:
        restore(spark, saved)
    expected_lines = spark.createDataFrame(
        [(n, no, line.rstrip("\r")) for n, no, line in lines],
        "file_name string, line_no bigint, line string")
    expected = sorted(tuple(r) for r in load_flat_files(expected_lines).collect())
    assert rows == expected
    assert len(rows) == 15
