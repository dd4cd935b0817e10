"""Spark session helpers and shared-storage locations.

Jobs read their storage locations from the session: checkpoints go to the
folder named by ``spark.checkpoint.dir`` (shared storage on a cluster), lake
tables under ``spark.vaultline.lake.root`` or else the SQL warehouse folder.
"""

from __future__ import annotations

import os
import uuid

from pyspark.sql import DataFrame, SparkSession

LAKE_ROOT_CONF = "spark.vaultline.lake.root"


def local_session(cores: int = 8, app: str = "vaultline", shuffle_partitions: int | None = None,
                  scratch: str | None = None, extra: dict | None = None) -> SparkSession:
    """A local session for tests and timing runs.

    ``scratch`` (a fresh folder per run) receives the warehouse, checkpoints
    and event log; a cluster session sets these to shared storage instead.
    """
    b = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions or cores))
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.coalescePartitions.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.adaptive.forceOptimizeSkewedJoin", "true")
        .config("spark.driver.memory", "8g")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.sql.sources.partitionOverwriteMode", "dynamic")
    )
    if scratch:
        b = (
            b.config("spark.sql.warehouse.dir", os.path.join(scratch, "warehouse"))
            .config("spark.checkpoint.dir", os.path.join(scratch, "checkpoints"))
        )
    for k, v in (extra or {}).items():
        b = b.config(k, v)
    spark = b.getOrCreate()
    spark.sparkContext.setLogLevel("ERROR")
    return spark


def warehouse_dir(spark: SparkSession) -> str:
    d = spark.conf.get("spark.sql.warehouse.dir")
    return d[len("file:"):] if d.startswith("file:") and not d.startswith("file://") else d


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by the session.

    Sessions that name none (local runs) get one under the warehouse folder,
    which a cluster also places on shared storage.
    """
    sc = spark.sparkContext
    d = sc.getCheckpointDir() or spark.conf.get("spark.checkpoint.dir", None)
    if not d:
        d = os.path.join(warehouse_dir(spark), "_checkpoints")
    if sc.getCheckpointDir() is None:
        sc.setCheckpointDir(d)
    return sc.getCheckpointDir() or d


def lake_root(spark: SparkSession) -> str:
    """Root folder of the bronze/silver/gold lake for this session."""
    return spark.conf.get(LAKE_ROOT_CONF, None) or os.path.join(warehouse_dir(spark), "vaultline_lake")


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether ``path`` exists on its file system (local, HDFS or object store)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(conf).exists(p)


def delete_folder(spark: SparkSession, path: str) -> None:
    """Delete a folder with all its files; callers pass only folders that they made themselves."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).delete(p, True)


def list_folders(spark: SparkSession, path: str) -> list[str]:
    """Names of the sub-folders directly under ``path`` (empty if it does not exist)."""
    jvm = spark.sparkContext._jvm
    conf = spark.sparkContext._jsc.hadoopConfiguration()
    p = jvm.org.apache.hadoop.fs.Path(path)
    fs = p.getFileSystem(conf)
    if not fs.exists(p):
        return []
    return [st.getPath().getName() for st in fs.listStatus(p) if st.isDirectory()]


def fresh_folder(parent: str, prefix: str) -> str:
    """A new, never used folder name under ``parent`` (nothing is created)."""
    return os.path.join(parent, f"{prefix}-{uuid.uuid4().hex[:12]}")


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` in the shared checkpoint folder and cut its lineage,
    so iterative jobs neither grow their plans nor recompute from the start
    after a lost executor."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)
