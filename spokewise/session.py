"""Where jobs keep intermediate tables, stream checkpoints and side outputs.

Everything durable goes under the shared folder the cluster names in
``spark.checkpoint.dir``, so a lost executor never loses state that lived on
one machine. Only a local session with no such setting (a laptop, a test) gets
a fresh temporary folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid
from collections.abc import Iterator
from contextlib import contextmanager

from pyspark.sql import SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"
SHUFFLE_CLEANUP_CONF = "spark.sql.classic.shuffleDependency.fileCleanup.enabled"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set up on first use.

    Reads ``spark.checkpoint.dir``. When it is unset and the session runs in
    local mode, a new temporary folder is created and registered; on a cluster
    an unset value is an error, because executors cannot share a local folder.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None) or spark.sparkContext.getCheckpointDir()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a shared folder before running on {master}")
        root = tempfile.mkdtemp(prefix="spokewise-")
        spark.conf.set(CHECKPOINT_CONF, root)
    if not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def scratch_path(spark: SparkSession, name: str) -> str:
    """A new, unused path under the checkpoint root for one run of one job."""
    return f"{checkpoint_root(spark)}/spokewise/{name}-{uuid.uuid4().hex[:12]}"


@contextmanager
def brief_shuffles(spark: SparkSession) -> Iterator[None]:
    """Within the block, Spark removes the shuffle files of every query as soon as it ends."""
    before = spark.conf.get(SHUFFLE_CLEANUP_CONF, None)
    spark.conf.set(SHUFFLE_CLEANUP_CONF, "true")
    try:
        yield
    finally:
        if before is None:
            spark.conf.unset(SHUFFLE_CLEANUP_CONF)
        else:
            spark.conf.set(SHUFFLE_CLEANUP_CONF, before)
