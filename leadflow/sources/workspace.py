"""Where jobs keep their outputs: snapshots, logs, persisted call results.

The root is the session setting ``spark.leadflow.workspace`` when present,
otherwise a folder under the cluster's shared checkpoint directory
(``spark.checkpoint.dir``). A session without either uses a folder under its
warehouse (``spark.sql.warehouse.dir``), which every executor can reach too.
"""

import uuid

from pyspark.sql import DataFrame, SparkSession


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint directory, placed in the warehouse when none is set."""
    sc = spark.sparkContext
    current = sc.getCheckpointDir()
    if current:
        return current
    configured = sc.getConf().get("spark.checkpoint.dir", None)
    if not configured:
        warehouse = spark.conf.get("spark.sql.warehouse.dir").rstrip("/")
        configured = f"{warehouse}/_checkpoints"
    sc.setCheckpointDir(configured)
    return sc.getCheckpointDir()


def workspace_root(spark: SparkSession) -> str:
    root = spark.conf.get("spark.leadflow.workspace", None)
    if root:
        return root.rstrip("/")
    return f"{checkpoint_dir(spark).rstrip('/')}/leadflow"


def new_run_dir(spark: SparkSession, name: str) -> str:
    """A fresh folder for one run of a job; nothing else writes there."""
    return f"{workspace_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def persist(df: DataFrame, path: str) -> DataFrame:
    """Write a result once and continue from the written copy.

    Reading back cuts the lineage: later actions never recompute (and so never
    repeat the side effects of) the plan that produced it.
    """
    df.write.mode("errorifexists").parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def cut_lineage(df: DataFrame) -> DataFrame:
    """Eager reliable checkpoint into the shared checkpoint directory."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
