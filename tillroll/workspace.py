"""Where jobs keep their staged, quarantined and published tables.

Jobs write under the shared folder the cluster names in
``spark.checkpoint.dir``, so every executor sees the same files and a lost
executor never takes staged data with it. Only a local session without a
checkpoint folder gets one made for it; a cluster session without one is an
error, because each executor would write to its own disk.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR_CONF = "spark.checkpoint.dir"


def shared_dir(spark: SparkSession) -> str:
    """The session's shared checkpoint folder, set to a new local one if unset."""
    configured = spark.conf.get(CHECKPOINT_DIR_CONF, None)
    if configured:
        return configured.rstrip("/")
    jsc = spark.sparkContext._jsc
    current = jsc.sc().getCheckpointDir()
    if current.isDefined():
        return current.get().rstrip("/")
    master = spark.sparkContext.master
    if master.split("[")[0] != "local":
        raise ValueError(f"set {CHECKPOINT_DIR_CONF} to a folder that all executors of {master} share")
    local = tempfile.mkdtemp(prefix="tillroll-")
    spark.sparkContext.setCheckpointDir(local)
    return spark.sparkContext._jsc.sc().getCheckpointDir().get().rstrip("/")


def work_path(spark: SparkSession, *parts: str) -> str:
    """A path under the shared folder, for tables a job owns."""
    return "/".join([shared_dir(spark), "tillroll", *parts])


def new_run_id() -> str:
    """A fresh identifier for one run's output folders."""
    return uuid.uuid4().hex[:12]


def reuse(df: DataFrame) -> DataFrame:
    """Write ``df`` once to the shared checkpoint folder and read it from there.

    For results a job uses several times: later uses read the checkpoint
    instead of recomputing the lineage, and a lost executor costs a re-read.
    """
    shared_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def staged(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet into a folder of its own and read it from there.

    Cuts the lineage like a checkpoint, and later reads keep column pruning
    and pushed filters. ``name`` only makes the folder recognisable.
    """
    path = work_path(df.sparkSession, "staged", f"{name}-{new_run_id()}")
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
