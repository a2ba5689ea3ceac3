"""Shared folders of a Spark session.

Lineage is cut, and intermediate outputs are kept, in the shared folder that
the cluster names in ``spark.checkpoint.dir``. Only a session on one machine
may do without that setting; it gets a fresh folder of its own.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_root(spark: SparkSession) -> str:
    """The session's checkpoint folder. A cluster session without one is an
    error, as no folder of a single machine is seen by all executors."""
    sc = spark.sparkContext
    if not sc.getCheckpointDir():
        configured = spark.conf.get("spark.checkpoint.dir", None)
        if not configured:
            if not sc.master.startswith("local[") and sc.master != "local":
                raise RuntimeError("set spark.checkpoint.dir to a folder that the driver and all executors share")
            configured = tempfile.mkdtemp(prefix="termweight-checkpoints-")
        sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def work_dir(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the checkpoint folder for one run's
    outputs. The path is fresh, so nothing earlier is ever overwritten."""
    return f"{checkpoint_root(spark).rstrip('/')}/termweight-{name}-{uuid.uuid4().hex[:12]}"


def stored(df: DataFrame, name: str) -> DataFrame:
    """``df`` written to a new shared folder and read back. That cuts its lineage
    and tells Spark its real size, so that small tables go to all executors and
    the rows that meet them stay where they are."""
    path = work_dir(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
