"""Loading delivered data files into a typed observations table.

``run_load_flat_files`` parses every delivered line once and writes it, with
its outcome, to one line table partitioned by outcome: the good rows form
the observations partition, the rejected lines, with their reasons, the
quarantine partition.  ``load_delivered_files`` does the same starting from
the raw text files, numbering their lines first.  Lines repeated across files are kept: each is
its own delivered row, identified by file name and line number.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from laborstat.session import work_path
from laborstat.sources import read_table
from laborstat.sources.flat_files import (
    OBSERVATION,
    classify_lines,
    good_rows,
    line_outcomes,
    read_numbered_lines,
    read_outcome,
)


def load_flat_files(lines: DataFrame) -> DataFrame:
    """Typed observation rows of delivered file lines (rejected lines dropped)."""
    return good_rows(classify_lines(lines))


def store_flat_files(lines: DataFrame, folder: str) -> DataFrame:
    """Parse lines once and write them to ``folder``, partitioned by outcome.

    The observations (typed rows) and the quarantine (rejected lines with
    their reasons) are the ``observation`` and ``quarantine`` partitions of
    that one table; ``read_outcome`` reads either.  Returns the observations.
    """
    line_outcomes(classify_lines(lines)).write.partitionBy("outcome").parquet(folder)
    return read_outcome(lines.sparkSession, folder, OBSERVATION)


def run_load_flat_files(spark: SparkSession, source_dir: str) -> DataFrame:
    """Load the delivered lines of a folder; return the stored observations."""
    return store_flat_files(read_table(spark, source_dir, "release_lines"),
                            work_path(spark, "loaded-lines"))


def load_delivered_files(spark: SparkSession, path: str, folder: str) -> DataFrame:
    """Load raw delivered text files at ``path`` into the line table at ``folder``.

    The files' lines are numbered per file (see ``read_numbered_lines``) and
    then checked and stored like delivered line rows.  Returns the stored
    observations.
    """
    return store_flat_files(read_numbered_lines(spark, path), folder)


_T = "CASE WHEN suffix(line, chr(13)) THEN left(line, length(line) - 1) ELSE line END"

LOAD_FLAT_FILES_SQL = f"""WITH l AS (
    SELECT file_name, line_no, {_T} AS t FROM release_lines
), p AS (
    SELECT file_name, line_no, t, string_split(t, chr(9)) AS f FROM l
), q AS (
    SELECT file_name, line_no, t, len(f) AS n, upper(trim(f[1])) AS sid, trim(f[2]) AS y,
           upper(trim(f[3])) AS per, trim(f[4]) AS v, trim(f[5]) AS fn
    FROM p
)
SELECT file_name, line_no, sid AS series_id, CAST(y AS INTEGER) AS year, per AS period,
       CAST(v AS DECIMAL(18,3)) AS value, nullif(fn, '') AS footnote_codes
FROM q
WHERE line_no <> 1 AND n = 5 AND trim(t) <> ''
  AND regexp_matches(sid, '^CE.{{11}}$') AND regexp_matches(y, '^[0-9]{{4}}$')
  AND regexp_matches(per, '^M(0[1-9]|1[0-3])$')
  AND regexp_matches(v, '^[+-]?[0-9]+(\\.[0-9]{{1,3}})?$')
  AND TRY_CAST(v AS DECIMAL(18,3)) IS NOT NULL"""
