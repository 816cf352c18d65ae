"""Field parsers: series ids, titles, addresses and delivered lines."""

from __future__ import annotations

import pytest

from laborstat.functions import address_parts, series_id_parts, title_parts
from laborstat.plans.reconcile import catalog_id_mismatch


def parse(spark, parts_fn, values, column="c"):
    df = spark.createDataFrame([(v,) for v in values], f"{column} string")
    parts = parts_fn(column)
    return [tuple(r) for r in df.select(*[p.alias(k) for k, p in parts.items()]).collect()]


def test_series_ids(spark):
    got = parse(spark, series_id_parts, ["CES0000000001", " ceu6000010011 ", "CEU60000100", None,
                                         "CEUAB00010011"])
    assert got == [("S", 0, 0, 1), ("U", 60, 60000100, 11), (None,) * 4, (None,) * 4, (None,) * 4]


def test_titles(spark):
    got = parse(spark, title_parts, [
        "Average weekly earnings of production and nonsupervisory employees, family clothing stores, "
        "not seasonally adjusted",
        "All employees, thousands, trade, transport, and utilities, seasonally adjusted",
        "one, comma", None, "a,,b"])
    assert got == [
        ("Average weekly earnings of production and nonsupervisory employees",
         "family clothing stores", "not seasonally adjusted"),
        ("All employees", "and utilities", "seasonally adjusted"),
        (None, None, None), (None, None, None), ("a", "", "b")]


@pytest.mark.parametrize("addr,expected", [
    ("505 S. Flower Street, Los Angeles, CA 90017", (505, "S. Flower Street", "Los Angeles", "CA", "90017")),
    ("2000 K Street NW, Washington, DC 20006-0001", (2000, "K Street NW", "Washington", "DC", "20006-0001")),
    ("9 Elm Road, Suite 4, Salem, OR 97301", (9, "Elm Road", "Salem", "OR", "97301")),
    ("19055   E. Neszu Lane ,  Ro,oh   47069  ", (19055, "E. Neszu Lane", "Ro", "oh", "47069")),
    ("3330 Venka Avenue, Suite 494, Øster Falls, GA 09596", (3330, "Venka Avenue", "Øster Falls", "GA", "09596")),
    ("PO Box 5, Reno, NV 89501", (None,) * 5),
    ("no commas", (None,) * 5),
    ("", (None,) * 5),
    (None, (None,) * 5),
])
def test_addresses(spark, addr, expected):
    # made-up addresses
    assert parse(spark, address_parts, [addr]) == [expected]


def test_catalog_id_mismatch(spark):
    from builders import SERIES_DDL
    rows = [("CES6000010001", 60, 60000100, 1, "S", "t", None, 2000, "M01", 2020, "M12"),
            ("CES6000010001", 60, 60000100, 1, "S", "t", None, 2000, "M01", 2020, "M12"),
            ("CEU6000010002", 60, 60000200, 2, "S", "t", None, 2000, "M01", 2020, "M12"),
            ("CEU6000010003", None, 60000100, 3, "U", "t", None, 2000, "M01", 2020, "M12")]
    got = {r["series_id"]: r["mismatch"]
           for r in catalog_id_mismatch(spark.createDataFrame(rows, SERIES_DDL)).collect()}
    assert got == {"CEU6000010002": "seasonal,industry_code",
                   "CEU6000010003": "supersector_code"}


def test_text_helpers(spark):
    from laborstat.functions import concat_text, text_length
    df = spark.createDataFrame([("ab  ", None), (None, "x")], "a string, b string")
    got = [tuple(r) for r in df.select(concat_text("a", "b", "a"), text_length("a")).collect()]
    assert got == [("ab  ab  ", 2), ("x", None)]
