"""Where jobs keep their outputs and intermediate tables.

Jobs write under the shared folder named by ``spark.checkpoint.dir`` so
that every executor sees the same files and a lost executor loses nothing.
A local-mode session without that setting gets a fresh folder of its own,
created for this process; on a cluster the setting is required.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

from transitlens.session import checkpoint_root


def ensure_checkpoint_root(spark: SparkSession) -> str:
    """The shared checkpoint folder, also registered as the context's
    checkpoint directory so ``DataFrame.checkpoint()`` can use it."""
    root = checkpoint_root(spark)
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder shared by the cluster")
        root = tempfile.mkdtemp(prefix="transitlens-")
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(root)
    return root


def job_dir(spark: SparkSession, name: str) -> str:
    """A new, empty folder for one run of job ``name``."""
    root = ensure_checkpoint_root(spark).rstrip("/")
    return f"{root}/transitlens-jobs/{name}-{uuid.uuid4().hex}"


def stored(df: DataFrame, name: str = "steps") -> DataFrame:
    """``df``, written to a new folder and read back.

    For tables that are derived from each other again and again.  A checkpoint
    keeps what Spark has inferred about the columns, which multiplies with
    every join until planning fills the driver's memory; a stored table starts afresh.
    """
    path = job_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
