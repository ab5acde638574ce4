"""Session helpers: a tuned local session and the shared working folder.

Jobs that write intermediate data (lakes, checkpoints, quarantines) put it
under the folder the cluster names in ``spark.checkpoint.dir``.  That folder is
shared by every executor, so a lost executor never takes written data with it.
A folder is only chosen here when the session has none (local runs and tests).
"""

from __future__ import annotations

import os
import tempfile
import uuid

from pyspark.sql import DataFrame, SparkSession

CHECKPOINT_CONF = "spark.checkpoint.dir"


def local_session(cores: int | str = "*", app: str = "saleslake") -> SparkSession:
    """A local session with the settings the jobs assume (UTC, AQE, no UI)."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", "8")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config(
            "spark.sql.streaming.stateStore.providerClass",
            "org.apache.spark.sql.execution.streaming.state.RocksDBStateStoreProvider",
        )
        .config("spark.driver.memory", os.environ.get("SALESLAKE_DRIVER_MEMORY", "8g"))
    )
    spark = builder.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def shared_root(spark: SparkSession) -> str:
    """The shared folder for written intermediate data.

    Reads ``spark.checkpoint.dir`` from the session (or the checkpoint folder
    already set on the SparkContext).  Only when neither is set and Spark runs
    in local mode, as in tests, a fresh folder is created and registered; on a
    cluster a missing setting is an error, since a machine-local folder would
    not survive the loss of that machine.
    """
    root = spark.conf.get(CHECKPOINT_CONF, None)
    if not root:
        root = spark.sparkContext.getCheckpointDir()
    if not root:
        if not spark.sparkContext.master.startswith("local"):
            raise RuntimeError(f"set {CHECKPOINT_CONF} to a folder every executor can reach")
        root = tempfile.mkdtemp(prefix="saleslake-")
        spark.sparkContext.setCheckpointDir(root)
    elif not spark.sparkContext.getCheckpointDir():
        spark.sparkContext.setCheckpointDir(root)
    return root.rstrip("/")


def run_folder(spark: SparkSession, name: str) -> str:
    """A new, unique folder path under the shared root for one run of a job."""
    return f"{shared_root(spark)}/{name}-{uuid.uuid4().hex[:12]}"


def write_shared(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` as Parquet under the shared folder and return a DataFrame reading it.

    Unlike ``materialize`` the copy is columnar and compressed, so later steps
    read only the columns they use.
    """
    path = run_folder(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def materialize(df):
    """Write ``df`` once to the shared checkpoint folder and return a DataFrame reading it.

    For results used by several later steps: they read the written copy
    instead of recomputing (and re-parsing) the input, and the lineage is cut,
    so a lost executor does not send the job back to the raw input.
    """
    shared_root(df.sparkSession)
    return df.checkpoint(eager=True)
