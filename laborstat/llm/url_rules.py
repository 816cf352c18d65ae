"""Allow or block web addresses by given rules and by rules mined from labels.

Given rules name a host and the start of a path.  For all other addresses,
FP-growth finds combinations of address parts that go with bad pages.  Rules
with enough support and confidence are filed under their rarest part, so an
address is only held against rules that could match it.
"""

from __future__ import annotations

from dataclasses import dataclass
from math import ceil

from pyspark.ml.fpm import FPGrowth
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laborstat.session import work_path
from laborstat.sources import read_table

BAD = "(bad)"
MIN_SUPPORT = 0.002
# Labelled pages that a rule needs at any size of the table.
MIN_PAGES = 10
MIN_CONFIDENCE = 0.8
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"


@dataclass(frozen=True)
class HostRule:
    """Holds for a host and its subdomains where the path starts with ``path``."""

    verdict: str
    host: str
    path: str


HOST_RULES = (
    HostRule("block", "net", "/"),
    HostRule("allow", "example.net", "/en/"),
    HostRule("block", "example.com", "/de/"),
    HostRule("allow", "org", "/fr/"),
)


def host_and_path(url: Column) -> tuple[Column, Column]:
    """Host (A-Z lower-cased) and path; both empty for null or without ``://``."""
    part = lambda i: F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)([^?#]*)", i), F.lit(""))
    return F.translate(part(1), UPPER, LOWER), part(2)


def _fitting(rules: tuple[HostRule, ...]) -> Column:
    """The longest rule that fits ``host`` and ``path``, as a struct of its text and verdict."""
    found = F.lit(None).cast("struct<rule:string,verdict:string>")
    for rule in sorted(rules, key=lambda r: (len(r.host + r.path), r.host)):
        fits = ((F.col("host") == rule.host) | F.endswith("host", F.lit("." + rule.host))) & F.startswith(
            "path", F.lit(rule.path))
        found = F.when(fits, F.struct(F.lit(rule.host + rule.path).alias("rule"),
                                      F.lit(rule.verdict).alias("verdict"))).otherwise(found)
    return found


def parts() -> Column:
    """The distinct parts of an address: labels of its host and segments of its path, marked apart."""
    marked = lambda column, by, mark: F.transform(F.split(column, by), lambda part: F.concat(F.lit(mark), part))
    return F.array_except(
        F.array_distinct(F.concat(marked("host", r"\.", "host "), marked("path", "/", "path "))),
        F.array(F.lit("host "), F.lit("path ")))


def _bundles(posted: DataFrame, least: int) -> DataFrame:
    """Parts that occur on the same pages, under the first of them as their common ``item``.

    ``posted`` has a row for each ``page`` and ``part``.  Two sets of pages are
    taken as equal if their sizes and the sums of two hashes of their pages are.
    A long address whose parts only occur together so counts as one item, where
    FP-growth would try every combination of them.
    """
    total = lambda seed: F.sum(F.xxhash64("page", F.lit(seed)).cast("decimal(20,0)"))
    pages = posted.groupBy("part").agg(F.count(F.lit(1)).alias("pages"), total(1).alias("one"), total(2).alias("two"))
    return (pages.where(F.col("pages") >= least).groupBy("pages", "one", "two")
            .agg(F.sort_array(F.collect_list("part")).alias("bundle"))
            .select(F.col("bundle")[0].alias("item"), "bundle"))


def mined_rules(labelled: DataFrame, min_support: float = MIN_SUPPORT,
                min_confidence: float = MIN_CONFIDENCE, min_pages: int = MIN_PAGES) -> DataFrame:
    """``parts`` and ``confidence`` of the rules that tell bad addresses.

    ``labelled`` has ``parts`` and ``bad`` (boolean; null rows do not count).  A
    rule holds for at least ``min_pages`` bad pages and the share
    ``min_support`` of all labelled ones.  Of parts that always occur together
    it names all.  A rule that a shorter one makes superfluous is dropped.
    """
    spark, folder = labelled.sparkSession, work_path(labelled.sparkSession, "url-rules")
    (labelled.where("bad IS NOT NULL").select(F.monotonically_increasing_id().alias("page"), "parts", "bad")
     .write.parquet(f"{folder}/labelled"))
    pages = spark.read.parquet(f"{folder}/labelled")
    number = pages.count()
    least = max(min_pages, ceil(min_support * number))
    posted = pages.select("page", "bad", F.explode("parts").alias("part"))
    _bundles(posted, least).write.parquet(f"{folder}/bundles")
    bundles = spark.read.parquet(f"{folder}/bundles")
    found = F.collect_list("item")
    # Pages without a frequent part take no part in rules; they only count for the support.
    baskets = (posted.join(bundles.select("item"), F.col("part") == F.col("item")).groupBy("page", "bad")
               .agg(found.alias("items"))
               .select(F.when(F.col("bad"), F.array_append("items", F.lit(BAD))).otherwise(F.col("items")).alias("items")))
    size = max(baskets.count(), least)
    model = FPGrowth(minSupport=(least - 0.5) / size, minConfidence=min_confidence).fit(baskets)
    named = (model.associationRules.where(F.array_contains("consequent", BAD))
             .select("antecedent", "confidence", F.explode("antecedent").alias("item")).join(bundles, "item"))
    rules = named.groupBy("antecedent").agg(
        F.sort_array(F.flatten(F.collect_list("bundle"))).alias("parts"), F.first("confidence").alias("confidence"))
    rules = rules.select("parts", "confidence")
    # A longer rule is filed under each of its parts to meet the shorter ones within it.
    shorter = rules.select(F.col("parts").alias("fewer"), F.element_at("parts", 1).alias("part"))
    longer = rules.select("parts", F.explode("parts").alias("part"))
    superfluous = longer.join(shorter, "part").where(
        (F.size("fewer") < F.size("parts")) & (F.size(F.array_except("fewer", "parts")) == 0))
    return rules.join(superfluous.select("parts").distinct(), "parts", "left_anti")


def _matches(pages: DataFrame, rules: DataFrame) -> DataFrame:
    """Keys of pages that hold all parts of some rule."""
    wanted = rules.select("parts", F.explode("parts").alias("part"))
    posted = pages.select("page", F.explode("parts").alias("part"))
    frequency = posted.join(wanted.select("part").distinct(), "part", "left_semi").groupBy("part").count()
    index = (wanted.join(frequency, "part", "left").groupBy("parts")
             .agg(F.min_by("part", F.struct(F.coalesce("count", F.lit(0)), "part")).alias("part"))
             .withColumnRenamed("parts", "wanted"))
    held = pages.select("page", "parts", F.explode("parts").alias("part"))
    return (held.join(index, "part").where(F.size(F.array_except("wanted", "parts")) == 0)
            .select("page").distinct())


def judge_urls(pages: DataFrame, labels: DataFrame, rules: tuple[HostRule, ...] = HOST_RULES,
               min_support: float = MIN_SUPPORT, min_confidence: float = MIN_CONFIDENCE) -> DataFrame:
    """``page_id``, ``host``, ``path``, ``rule`` and ``verdict`` (allow or block) of every page.

    ``labels`` has ``page_id`` and ``bad``; of several labels for a page one
    that says bad wins.  Where no given rule fits, ``rule`` is null and the
    mined rules decide; without a match the page is allowed.  Null urls have no
    parts and are allowed.  Repeated pages stay; equal addresses get equal
    verdicts.
    """
    host, path = host_and_path(F.col("url"))
    split = pages.select("page_id", host.alias("host"), path.alias("path")).withColumn("parts", parts())
    known = labels.groupBy("page_id").agg(F.bool_or("bad").alias("bad"))
    mined = mined_rules(split.join(known, "page_id").select("parts", "bad"), min_support, min_confidence)
    address = F.struct("host", "path")
    distinct = split.groupBy(address.alias("page")).agg(F.first("parts").alias("parts"))
    blocked = _matches(distinct, mined).select(
        F.col("page.host").alias("host"), F.col("page.path").alias("path"), F.lit("block").alias("mined"))
    return split.withColumn("fit", _fitting(rules)).join(blocked, ["host", "path"], "left").select(
        "page_id", "host", "path", F.col("fit.rule").alias("rule"),
        F.coalesce("fit.verdict", "mined", F.lit("allow")).alias("verdict"))


def run_url_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Verdicts for all ``pages``; ``labels`` of low quality under a page's id count as bad."""
    labels = read_table(spark, source_dir, "labels").select(
        F.col("doc_id").alias("page_id"), (F.col("quality") == 0).alias("bad"))
    return judge_urls(read_table(spark, source_dir, "pages"), labels)
