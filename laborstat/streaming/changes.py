"""Tables that a stream keeps as change sets.

Every micro-batch appends its changes to a folder of its own.  The table is
what a merge makes of them all, and the merge absorbs repeats, so a batch that
runs again after a failure does no harm.  Now and then the merged table is
stored; from then on only it and the newer changes are read.
"""

from __future__ import annotations

import uuid
from collections.abc import Callable
from dataclasses import dataclass

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

# Micro-batches after which the merged table is stored.
BATCHES_TO_MERGE = 100


@dataclass(frozen=True)
class ChangeSets:
    """The change sets below ``folder``; ``merge`` keeps their columns and may be applied again."""

    spark: SparkSession
    folder: str
    merge: Callable[[DataFrame], DataFrame]
    batches_to_merge: int = BATCHES_TO_MERGE

    def _read(self, path: str) -> DataFrame | None:
        try:
            return self.spark.read.parquet(path)
        except AnalysisException as error:
            if error.getCondition() != "PATH_NOT_FOUND":
                raise
            return None  # nothing is stored yet

    def parts(self) -> list[DataFrame]:
        """The last stored merged table, if there is one, and the newer change sets."""
        changes, merged = self._read(self.folder), self._read(f"{self.folder}-merges")
        last = merged.agg(F.max(F.struct("epoch", "path"))).first()[0] if merged else None
        if changes is None or last is None:
            return [] if changes is None else [changes.drop("epoch")]
        return [self.spark.read.parquet(last["path"]), changes.where(F.col("epoch") > last["epoch"]).drop("epoch")]

    def current(self) -> DataFrame | None:
        """The table as it stands, or None before the first change."""
        parts = self.parts()
        if not parts:
            return None
        return self.merge(parts[0] if len(parts) == 1 else parts[0].unionByName(parts[1]))

    def append(self, changes: DataFrame, epoch: int) -> None:
        """Add the changes of one micro-batch, and store the merged table when it is time."""
        changes.write.mode("append").parquet(f"{self.folder}/epoch={epoch}")
        if (epoch + 1) % self.batches_to_merge == 0:
            path = f"{self.folder}-merged/{uuid.uuid4().hex}"
            self.current().write.parquet(path)
            # Named only once it is complete, so a failure leaves the earlier one in use.
            self.spark.createDataFrame([(epoch, path)], "epoch int, path string").write.mode("append").parquet(
                f"{self.folder}-merges")
