"""Turn each dialogue into one training sample for every speaker in it.

In a speaker's sample, that speaker's turns are the assistant's and are trained
on; everyone else is a user with a name.  A sample is a set of rendered turns
in order, so a dialogue of any length spreads over as many tasks as it needs.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from laborstat.sources import read_table

OPEN, CLOSE = "<|start|>", "<|end|>"
UNNAMED = "unknown"


def rotate_perspectives(turns: DataFrame) -> DataFrame:
    """Every turn of every dialogue, once for each speaker of the dialogue.

    ``turns`` has ``conv_id``, ``turn``, ``role`` (the speaker) and ``text``.
    Result: ``conv_id``, ``speaker`` (whose sample it is), ``turn``, ``role``
    (assistant or user), ``name`` (of a user), ``rendered``, and the characters
    to train on as ``mask_start`` (from 0) and ``mask_length`` (0 for users).
    A sample is its rows in the order of ``turn`` and ``tie``: turns that share a
    number come in the same order in every speaker's sample.

    The assistant's text and its end marker are trained on, the header is not.
    Markers inside a text are broken up.  A turn without a speaker is said by
    the user "unknown", who gets no sample; a null text is empty; rows with a
    null ``conv_id`` belong together; repeated turns stay.
    """
    said = turns.select("conv_id", "turn", F.col("role").alias("said_by"), F.coalesce("text", F.lit("")).alias("text"),
                        F.xxhash64("role", "text").alias("tie"))
    speakers = (turns.where(F.col("role").isNotNull())
                .select(F.col("conv_id").alias("of"), F.col("role").alias("speaker")).distinct())
    own = F.coalesce(F.col("said_by") == F.col("speaker"), F.lit(False))
    name = F.when(~own, F.coalesce("said_by", F.lit(UNNAMED)))
    clean = lambda column: F.replace(column, F.lit("<|"), F.lit("< |"))
    header = F.concat(F.lit(OPEN), F.when(own, F.lit("assistant")).otherwise(
        F.concat(F.lit("user name="), clean(name))), F.lit("\n"))
    body = F.concat(clean(F.col("text")), F.lit(CLOSE))
    return said.join(speakers, F.col("conv_id").eqNullSafe(F.col("of"))).select(
        "conv_id", "speaker", "turn", "tie", F.when(own, "assistant").otherwise("user").alias("role"),
        name.alias("name"), F.concat(header, body, F.lit("\n")).alias("rendered"),
        F.when(own, F.length(header)).otherwise(0).alias("mask_start"),
        F.when(own, F.length(body)).otherwise(0).alias("mask_length"))


def run_perspectives(spark: SparkSession, source_dir: str) -> DataFrame:
    """All of ``conversations`` from the perspective of every speaker."""
    return rotate_perspectives(read_table(spark, source_dir, "conversations"))
