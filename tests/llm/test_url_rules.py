"""Given rules by their definition, and mined rules on made-up addresses."""

from __future__ import annotations

import random
from itertools import combinations

from laborstat.llm.url_rules import judge_urls, mined_rules

# Addresses made up for the tests: their hosts are reserved names.
CASES = {
    "http://a.Example.NET/en/x?y#z": ("a.example.net", "/en/x", "example.net/en/", "allow"),
    "https://example.net/de/": ("example.net", "/de/", "net/", "block"),
    "https://example.net": ("example.net", "", None, "allow"),
    "x://example.com/de/1": ("example.com", "/de/1", "example.com/de/", "block"),
    "http://notexample.com/de/1": ("notexample.com", "/de/1", None, "allow"),
    "http://b.org/fr/": ("b.org", "/fr/", "org/fr/", "allow"),
    "http://b.org?u=http://c.net/": ("b.org", "", None, "allow"),
    "no scheme/x": ("", "", None, "allow"),
    "": ("", "", None, "allow"),
    None: ("", "", None, "allow"),
    "http://É.ORG/fr/\nx": ("É.org", "/fr/\nx", "org/fr/", "allow"),
}


def test_given_rules(spark):
    urls = [*CASES, "http://b.org/fr/"]
    pages = spark.createDataFrame([(i, u, "made up") for i, u in enumerate(urls)],
                                  "page_id long, url string, host string")
    labels = spark.createDataFrame([], "page_id long, bad boolean")
    got = {r.page_id: tuple(r)[1:] for r in judge_urls(pages, labels).collect()}
    assert [got[i] for i in range(len(urls))] == [CASES[u] for u in urls]
    assert judge_urls(pages.limit(0), labels).collect() == []


def test_mined_rules_need_the_whole_combination(spark):
    rows, labels = [], []
    for i in range(400):
        host, path = ["shop", "news"][i % 2], ["win", "read"][i // 2 % 2]
        rows.append((i, f"http://{host}.example.org/{path}/{i}"))
        if i < 300:
            labels.append((i, (host, path) == ("shop", "win")))
    rows += [(None, "http://shop.example.org/win/x"), (7, "http://shop.example.org/read")]
    labels += [(5, None), (None, True)]
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string"),
                     spark.createDataFrame(labels, "page_id long, bad boolean"), min_support=0.05)
    verdicts = [(r.host, r.path.split("/")[1], r.verdict) for r in got.collect()]
    assert len(verdicts) == 402
    assert all((v == "block") == (h.startswith("shop") and p == "win") for h, p, v in verdicts)


def test_mined_rules_equal_a_count_of_all_combinations(spark):
    rng = random.Random(6)
    pages = []
    for _ in range(200):
        parts = [p for p in "abcdef" if rng.random() < 0.4]
        parts += ["f-twin"] * ("f" in parts)  # always beside f
        pages.append((parts, rng.random() < (0.95 if {"a", "b"} <= {*parts} or "f" in parts else 0.2)))
    rows = spark.createDataFrame([*pages, (["a"], None)], "parts array<string>, bad boolean")
    names, rules = sorted({p for parts, _ in pages for p in parts}), {}
    for size in range(1, len(names) + 1):
        for rule in combinations(names, size):
            if ("f" in rule) != ("f-twin" in rule):
                continue  # parts that always occur together are named together
            held = [bad for parts, bad in pages if {*rule} <= {*parts}]
            shorter = any({*other} < {*rule} for other in rules)
            if sum(held) >= 15 and sum(held) >= 0.8 * len(held) and not shorter:
                rules[rule] = sum(held) / len(held)
    got = mined_rules(rows, min_support=0.01, min_pages=15).collect()
    assert len(rules) > 1
    assert {tuple(r.parts): round(r.confidence, 9) for r in got} == {k: round(v, 9) for k, v in rules.items()}


def test_long_addresses_do_not_multiply(spark):
    long = "http://deep.example.org/" + "/".join(f"s{i}" for i in range(200))
    rows = [(i, f"{long}/{i}" if i % 50 == 0 else f"http://b{i % 9}.example.org/x") for i in range(2000)]
    rows.append((5000, "http://once.example.org/" + "/".join(f"t{i}" for i in range(200))))
    labels = spark.createDataFrame([(i, i % 50 == 0 or i == 5000) for i, _ in rows], "page_id long, bad boolean")
    got = judge_urls(spark.createDataFrame(rows, "page_id long, url string"), labels).collect()
    assert {r.page_id for r in got if r.verdict == "block"} == {i for i in range(0, 2000, 50)}
