"""The industry list as a tree: every industry with all those below it."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborstat.plans.industries import industry_parents
from laborstat.session import work_path
from laborstat.sources import read_table


def descendants(parents: DataFrame) -> DataFrame:
    """All pairs of a code and one below it, with the ``steps`` between them.

    ``parents`` has ``industry_code`` and ``parent_code`` (NULL at the top).
    Each round joins the longest paths found so far with all paths, which
    doubles their reach: a tree 1,000 levels deep takes ten rounds.  A round's
    paths are stored, so neither plans nor the work after a failure pile up.
    """
    spark = parents.sparkSession
    paths = parents.where(F.col("parent_code").isNotNull()).select(
        F.col("parent_code").alias("industry_code"), F.col("industry_code").alias("descendant_code"),
        F.lit(1).alias("steps"))
    folders, reach = [], 1
    while True:
        folders.append(work_path(spark, "industry-paths"))
        paths.write.parquet(folders[-1])
        found = spark.read.parquet(*folders)
        longest = found.where(F.col("steps") == reach)
        if longest.isEmpty():
            return found
        onward = found.select(F.col("industry_code").alias("middle"),
                              F.col("descendant_code").alias("end"), F.col("steps").alias("more"))
        paths = longest.join(onward, F.col("descendant_code") == F.col("middle")).select(
            "industry_code", F.col("end").alias("descendant_code"),
            (F.col("steps") + F.col("more")).alias("steps"))
        reach *= 2


def industry_descendants(industries: DataFrame) -> DataFrame:
    """Every industry with each industry below it, however deep, and both names.

    With it a figure can be summed over a whole branch of the list in one join.
    """
    name = lambda code: industries.select(
        F.col("industry_code").alias(f"{code}_code"), F.col("industry_name").alias(f"{code}_name"))
    return (descendants(industry_parents(industries))
            .join(name("industry"), "industry_code").join(name("descendant"), "descendant_code")
            .select("industry_code", "industry_name", "descendant_code", "descendant_name", "steps"))


def run_industry_descendants(spark: SparkSession, source_dir: str) -> DataFrame:
    return industry_descendants(read_table(spark, source_dir, "industries"))


INDUSTRY_DESCENDANTS_SQL = """WITH RECURSIVE outline AS (
    SELECT c.industry_code, (
        SELECT arg_max(p.industry_code, (p.sort_sequence, p.industry_code)) FROM industries p
        WHERE p.display_level < c.display_level
          AND (p.sort_sequence, p.industry_code) < (c.sort_sequence, c.industry_code)) AS parent
    FROM industries c
), below AS (
    SELECT parent AS top, industry_code AS code, 1 AS steps FROM outline WHERE parent IS NOT NULL
    UNION ALL
    SELECT b.top, o.industry_code, b.steps + 1 FROM below b JOIN outline o ON o.parent = b.code
)
SELECT top AS industry_code, t.industry_name, code AS descendant_code,
       d.industry_name AS descendant_name, steps
FROM below JOIN industries t ON t.industry_code = top JOIN industries d ON d.industry_code = code"""
