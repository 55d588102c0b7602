"""Where jobs keep stored tables, checkpoints and stream state.

The folder comes from the session's ``spark.checkpoint.dir`` (a shared
file system on a cluster) or the folder set with ``setCheckpointDir``.  Only
a local-mode session with neither gets a fresh temporary folder, which then
becomes its checkpoint folder.
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

_KEY = "spark.checkpoint.dir"


def checkpoint_root(spark: SparkSession) -> str:
    """The session's shared checkpoint folder (set for local sessions if unset)."""
    root = spark.conf.get(_KEY, None) or spark.sparkContext.getCheckpointDir()
    if root:
        return root
    if not spark.sparkContext.master.startswith("local"):
        raise RuntimeError(f"set {_KEY} to a folder every executor can reach")
    spark.sparkContext.setCheckpointDir(tempfile.mkdtemp(prefix="reelrank-"))
    return spark.sparkContext.getCheckpointDir()


def new_folder(spark: SparkSession, purpose: str) -> str:
    """A new, unique folder path under the checkpoint root for one run."""
    return os.path.join(checkpoint_root(spark), f"{purpose}-{uuid.uuid4().hex[:12]}")


def stored(df: DataFrame, purpose: str) -> DataFrame:
    """``df`` written once under the checkpoint root and read back.

    Later steps read the files instead of computing ``df`` again, also after
    an executor is lost.
    """
    path = new_folder(df.sparkSession, purpose)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
