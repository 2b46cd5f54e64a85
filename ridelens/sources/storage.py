"""Where jobs keep their own files when the caller names no location.

Scratch and staging data lives under the session's checkpoint directory,
which on a cluster is the shared folder named by ``spark.checkpoint.dir``.
Only a local session without that setting gets a private folder.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, configuring it if needed.

    Uses the directory already set on the context, else the
    ``spark.checkpoint.dir`` setting. A local-mode session with neither gets a
    fresh private folder; any other session must name a shared one, because a
    machine-local folder is invisible to other executors.
    """
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        if not sc.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by all executors")
        configured = tempfile.mkdtemp(prefix="ridelens-")
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def fresh_location(spark: SparkSession, name: str) -> str:
    """A new, unused folder path under the checkpoint root for one run."""
    root = checkpoint_root(spark).rstrip("/")
    return f"{root}/{name}-{uuid.uuid4().hex}"


def stored(spark: SparkSession, df: DataFrame, name: str) -> DataFrame:
    """``df`` written under the checkpoint root and read back; later steps start from the files."""
    path = fresh_location(spark, name)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
