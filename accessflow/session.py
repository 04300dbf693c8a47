"""Session settings the jobs rely on, and where they may write.

Written tables and streaming checkpoints live under the shared folder the cluster names
in ``spark.checkpoint.dir``.  Only when that setting is missing *and* Spark runs in local
mode (tests, a laptop) does the library pick a private temporary folder itself.
"""

from __future__ import annotations

import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_DIR = "spark.checkpoint.dir"


def configure(spark: SparkSession) -> SparkSession:
    """Session options every job needs: UTC times (bucketing reads written hours,
    instants are UTC) and adaptive execution for skew and partition coalescing."""
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The folder from ``spark.checkpoint.dir``, set to a temporary one in local mode only."""
    root = spark.conf.get(CHECKPOINT_DIR, None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        root = jdir.get() if jdir.isDefined() else None
    if root:
        return root.rstrip("/")
    master = spark.sparkContext.master or ""
    if not master.startswith("local"):
        raise RuntimeError(
            f"set {CHECKPOINT_DIR} to a folder every executor can reach before running jobs"
        )
    root = tempfile.mkdtemp(prefix="accessflow-")
    spark.sparkContext.setCheckpointDir(root)
    return spark.sparkContext.getCheckpointDir()


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of one job: nothing else writes there."""
    return f"{shared_root(spark)}/accessflow-runs/{name}-{uuid.uuid4().hex[:12]}"


def materialized(df: DataFrame, label: str) -> DataFrame:
    """Write ``df`` once as a Parquet table in a fresh run folder and read it back.

    Cuts the lineage: values computed once (row ids, sampled range bounds, split
    boundaries) stay the same for every later use, even if executors are lost."""
    spark = df.sparkSession
    path = new_run_dir(spark, label)
    df.write.parquet(path)
    return spark.read.schema(df.schema).parquet(path)
