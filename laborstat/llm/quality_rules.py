"""Judge texts by a table of thresholds on counts and ratios.

The measures and the table compile to one projection of built-in column
expressions; no rows move between tasks.
"""

from __future__ import annotations

from dataclasses import dataclass
from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from laborstat.llm.corpus import WHITE_SPACE, where_measured
from laborstat.sources import read_table

SYMBOLS = "#*$%&|<>"
# Frequent short words of English, German, French and Spanish.
STOP_WORDS = (
    "the of and to in is that it for was as with be on by at are this from have not or an "
    "der die das und zu den mit von ist im sich auf nicht ein eine dem "
    "le la les de des et un une du que qui dans pour est pas sur par au avec "
    "el los las y en con para se su lo una como al del").split()


@dataclass(frozen=True)
class Rule:
    """A text passes if ``measure`` lies between ``least`` and ``most``, where given."""

    measure: str
    least: float | None = None
    most: float | None = None


BASE_RULES = (
    Rule("n_words", least=50),
    Rule("repeat_word_ratio", most=0.5),
)
RULES = (
    Rule("mean_word_chars", least=2, most=15),
    Rule("symbol_word_ratio", most=0.1),
    Rule("duplicate_line_ratio", most=0.5),
    Rule("stop_word_ratio", least=0.02),
)


def _passes(rules: tuple[Rule, ...]) -> Column:
    tests = [F.col(rule.measure) >= rule.least for rule in rules if rule.least is not None]
    tests += [F.col(rule.measure) <= rule.most for rule in rules if rule.most is not None]
    return reduce(Column.__and__, tests, F.lit(True))


def _repeated_words() -> tuple[Column, Column, Column]:
    """How many words lie in a window of three words found twice or more in the text.

    Three steps: the numbered windows, the repeated ones, and their words.
    Sorted by their hashes, equal windows are neighbours.
    """
    numbers = F.expr("""sort_array(transform(sequence(0, CAST(n_words AS INT) - 3), i ->
        struct(xxhash64(words[i], words[i + 1], words[i + 2]) AS hash, i AS place)))""")
    repeated = F.expr("""filter(windows, (w, i) ->
        (i > 0 AND w.hash = windows[i - 1].hash) OR (i < n_words - 3 AND w.hash = windows[i + 1].hash)).place""")
    covered = F.expr("""size(array_distinct(flatten(transform(repeated, i -> array(i, i + 1, i + 2)))))""")
    return numbers, repeated, covered


def measured(documents: DataFrame) -> DataFrame:
    """All rows and columns of ``documents`` as ``row``, with the measures of ``text``."""
    text = F.coalesce(F.col("text"), F.lit(""))
    numbers, repeated, covered = _repeated_words()
    bare = F.btrim("body", F.lit(WHITE_SPACE))
    lines = F.expr(f"filter(split(body, '\\n'), line -> btrim(line, '{WHITE_SPACE}') != '')")
    stops = ", ".join(f"'{word}'" for word in STOP_WORDS)
    ratio = lambda part, whole: F.coalesce(F.try_divide(F.col(part), F.col(whole)), F.lit(0.0))
    return (
        documents.select(F.struct(*[documents[f"`{c}`"] for c in documents.columns]).alias("row"), text.alias("body"))
        .withColumn("words", F.when(bare == "", F.array().cast("array<string>"))
                    .otherwise(F.split(bare, r"[\x20\x09-\x0D]+")))
        .withColumn("lines", lines)
        .withColumn("n_words", F.size("words").cast("long"))
        .withColumn("windows", F.when(F.col("n_words") > 2, numbers))
        .withColumn("repeated", repeated)
        .select(
            "row", "n_words",
            F.length(F.translate("body", WHITE_SPACE, "")).cast("long").alias("word_chars"),
            (F.length("body") - F.length(F.translate("body", SYMBOLS, ""))).cast("long").alias("n_symbols"),
            (F.size("lines") - F.size(F.array_distinct("lines"))).cast("long").alias("n_dup_lines"),
            F.size("lines").alias("n_lines"),
            F.coalesce(covered, F.lit(0)).cast("long").alias("n_repeat_words"),
            F.expr(f"size(filter(words, w -> lower(w) IN ({stops})))").alias("n_stop_words"))
        .withColumns({
            "mean_word_chars": ratio("word_chars", "n_words"),
            "symbol_word_ratio": ratio("n_symbols", "n_words"),
            "duplicate_line_ratio": ratio("n_dup_lines", "n_lines"),
            "stop_word_ratio": ratio("n_stop_words", "n_words"),
            "repeat_word_ratio": ratio("n_repeat_words", "n_words")}))


def judge(documents: DataFrame, base_rules: tuple[Rule, ...] = BASE_RULES,
          rules: tuple[Rule, ...] = RULES) -> DataFrame:
    """The measures of every row, ``base_failed`` and ``kept``.

    ``kept`` is true for texts that pass both tables.  A null text counts as
    empty: it has no words, and fails.  Ratios without a divisor are 0.  One
    row per input row; ``row`` holds its columns, whatever their names.
    """
    return (measured(documents).withColumn("base_failed", ~_passes(base_rules))
            .withColumn("kept", ~F.col("base_failed") & _passes(rules)))


def keep_good(documents: DataFrame) -> DataFrame:
    """The rows of ``documents`` that pass, unchanged."""
    return where_measured(judge(documents), F.col("kept")).select("row.*")


def run_quality_rules(spark: SparkSession, source_dir: str) -> DataFrame:
    """Measures and verdict for each of ``documents``."""
    return judge(read_table(spark, source_dir, "documents").select("doc_id", "text")).select(
        "row.doc_id", "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words",
        "base_failed", "kept", "mean_word_chars", "symbol_word_ratio", "duplicate_line_ratio",
        "stop_word_ratio")
