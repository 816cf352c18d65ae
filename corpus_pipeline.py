"""Prepare ``documents`` for training a language model, in five stages.

Each stage takes the rows that the one before kept, and is stored before the
next one reads it, so a failure costs one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborstat.llm import (
    decontamination,
    near_duplicates,
    quality_rules,
    repeated_passages,
    sentence_pieces,
)
from laborstat.session import work_path
from laborstat.sources import read_table


def keep_good(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts that pass the quality rules."""
    return quality_rules.keep_good(docs)


def drop_near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One text of each group of near-duplicates."""
    return near_duplicates.keep_one_of_each_group(docs)


def cut_repeated_passages(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All texts, without the passages that occur more than once; ``n_chars`` follows the text."""
    cut = repeated_passages.remove_repeated_passages(docs)
    columns = {"text": F.col("text"), "n_chars": F.length("text").cast("long")}
    return cut.select(*[columns.get(name, F.col("row").getField(name)).alias(name)
                        for name in docs.columns])


def drop_benchmark_texts(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Texts that hold no benchmark item."""
    return decontamination.keep_clean(docs, read_table(spark, sf_dir, "benchmark"))


def encode(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Token ids of every text, and the text that they decode to, with its source and language."""
    return sentence_pieces.encode_and_decode(docs, sentence_pieces.read_model(), keep=("source", "lang"))


STAGES = [
    ("quality rules", keep_good),
    ("near-duplicates", drop_near_duplicates),
    ("repeated passages", cut_repeated_passages),
    ("benchmark texts", drop_benchmark_texts),
    ("token ids", encode),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """All stages over ``documents``."""
    docs = read_table(spark, sf_dir, "documents")
    for name, stage in STAGES:
        path = work_path(spark, name.replace(" ", "-"))
        stage(spark, docs, sf_dir).write.parquet(path)
        docs = spark.read.parquet(path)
    return docs
