"""Session settings and the shared work folder."""

from __future__ import annotations

import re
import tempfile
import uuid

from pyspark.sql import SparkSession

# Settings every job relies on: adaptive execution (partition coalescing and
# skew-join splitting at run time), UTC timestamps, and ANSI arithmetic.
DEFAULT_CONF = {
    "spark.sql.adaptive.enabled": "true",
    "spark.sql.adaptive.coalescePartitions.enabled": "true",
    "spark.sql.adaptive.skewJoin.enabled": "true",
    "spark.sql.session.timeZone": "UTC",
    "spark.sql.ansi.enabled": "true",
}

CHECKPOINT_DIR_KEY = "spark.checkpoint.dir"


def build_session(master: str | None = None, app_name: str = "laborstat",
                  conf: dict[str, str] | None = None) -> SparkSession:
    """Create or reuse a session with the package's default settings.

    ``conf`` overrides or extends the defaults (for example
    ``spark.sql.shuffle.partitions`` sized to the cluster).
    """
    builder = SparkSession.builder.appName(app_name)
    if master:
        builder = builder.master(master)
    for key, value in {**DEFAULT_CONF, **(conf or {})}.items():
        builder = builder.config(key, value)
    return builder.getOrCreate()


def checkpoint_root(spark: SparkSession) -> str:
    """The shared folder named by ``spark.checkpoint.dir``.

    Written tables, stream checkpoints and lineage cuts live below it, so
    they are visible to every executor.  Where the setting is absent, a session
    that runs in one process gets a scratch folder for its lifetime; on a
    cluster this raises, as executors do not see each other's local folders.
    """
    root = spark.conf.get(CHECKPOINT_DIR_KEY, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not re.match(r"local(\[|$)", spark.sparkContext.master):
            raise ValueError(
                f"{CHECKPOINT_DIR_KEY} is not set; point it at a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="laborstat-")
        spark.conf.set(CHECKPOINT_DIR_KEY, root)
    return root.rstrip("/")


def work_path(spark: SparkSession, name: str) -> str:
    """A fresh, unique folder below the shared folder for one job's output."""
    return f"{checkpoint_root(spark)}/laborstat/{name}-{uuid.uuid4().hex}"
