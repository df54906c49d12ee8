"""Working folders for jobs that write: stores, quarantine and stream state.

Jobs place what they write under the cluster's checkpoint folder, which the
session names in ``spark.checkpoint.dir`` and which must be shared storage on a
cluster. Only a local-mode session without that setting (a test on one
machine) gets a temporary folder of its own; on a cluster the setting is
required, because a machine-local folder is not visible to other executors.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder; a local-mode session without one gets one."""
    root = spark.conf.get("spark.checkpoint.dir", None) or spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a folder on storage shared by all executors")
        root = tempfile.mkdtemp(prefix="pricebars-checkpoints-")
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def new_work_dir(spark: SparkSession, job: str) -> str:
    """A fresh, unused folder for one run of ``job`` under the checkpoint root."""
    return f"{checkpoint_root(spark)}/pricebars/{job}-{uuid.uuid4().hex[:12]}"


def stage(df: DataFrame, job: str) -> DataFrame:
    """Write ``df`` as Parquet to a fresh folder under the checkpoint root; read it back.

    This cuts the lineage like ``checkpoint()`` does, so a job can replace
    the files its input came from, but stores compressed columns instead of
    serialized rows. The staged folder is left for the checkpoint folder's
    retention policy.
    """
    path = new_work_dir(df.sparkSession, f"{job}-staged")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
