"""Small corpora for the tests; all texts are made up."""

from __future__ import annotations

import random

from pyspark.sql import DataFrame, SparkSession

WORDS = "alder birch cedar elm fir hazel larch maple oak pine rowan willow été naïve".split()


def documents(spark: SparkSession, rows: list[tuple]) -> DataFrame:
    """Rows of (doc_id, text), with further columns whose names operators also use inside."""
    return spark.createDataFrame(
        [(i, text, "en", "made up", "x", 1, "y") for i, text in rows],
        "doc_id long, text string, lang string, source string, block string, row_key int, data string")


def prose(seed: int, words: int, gap: str = " ") -> str:
    rng = random.Random(seed)
    return gap.join(rng.choice(WORDS) + str(rng.randrange(50)) for _ in range(words))
