"""Streaming sources and sinks shared by the streaming jobs.

Sources are folders that receive files over time (the fraud feed, session
logs), read with the declared raw schema.  Three sinks are used:

- the file sink (append mode), exactly once through its own metadata log;
- a snapshot sink for complete-mode results: each micro-batch writes the whole
  (small) result to a new folder and appends a commit row naming it, so a
  replayed batch after a restart simply commits again and readers always see
  one complete snapshot;
- a change sink for alerts (update mode): each micro-batch writes only new and
  changed rows, committed in the same way, and readers take the newest row of
  each key.
"""

from __future__ import annotations

import datetime as dt
import os
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from vaultline.session import path_exists
from vaultline.sources.schemas import RAW_SCHEMAS

SNAPSHOT_LOG = T.StructType([
    T.StructField("epoch", T.LongType()),
    T.StructField("path", T.StringType()),
    T.StructField("committed_at", T.TimestampType()),
])


def read_feed(spark: SparkSession, folder: str, table: str, fmt: str = "parquet",
              max_files_per_trigger: int | None = None) -> DataFrame:
    """A raw table's landing folder as an append-only stream of new files."""
    r = spark.readStream.schema(RAW_SCHEMAS[table])
    if max_files_per_trigger:
        r = r.option("maxFilesPerTrigger", max_files_per_trigger)
    return r.format(fmt).load(folder)


def snapshot_writer(out_dir: str):
    """foreachBatch function writing each batch's rows to a folder of its own and committing it."""

    def write(batch: DataFrame, epoch: int) -> None:
        path = os.path.join(out_dir, f"epoch={epoch}-{uuid.uuid4().hex[:8]}")
        batch.write.mode("errorifexists").parquet(path)
        now = dt.datetime.now(dt.timezone.utc).replace(tzinfo=None)
        entry = batch.sparkSession.createDataFrame([(int(epoch), path, now)], SNAPSHOT_LOG)
        entry.coalesce(1).write.mode("append").parquet(os.path.join(out_dir, "_commits"))

    return write


def change_writer(out_dir: str):
    """``snapshot_writer`` for update mode: its rows also carry the batch they come from."""
    write = snapshot_writer(out_dir)
    return lambda batch, epoch: write(batch.withColumn("_epoch", F.lit(epoch)), epoch)


def read_changes(spark: SparkSession, out_dir: str, keys: list[str]) -> DataFrame:
    """The newest committed row of each key of a change sink."""
    paths = [r["path"] for r in spark.read.schema(SNAPSHOT_LOG).parquet(os.path.join(out_dir, "_commits")).select("path").collect()]
    rows = spark.read.parquet(*paths)
    columns = [c for c in rows.columns if c != "_epoch"]
    newest = rows.groupBy(*keys).agg(F.max_by(F.struct(*columns), "_epoch").alias("row"))
    return newest.select(*[F.col("row")[c].alias(c) for c in columns])


def read_snapshot(spark: SparkSession, out_dir: str) -> DataFrame:
    """Newest committed snapshot of a snapshot sink."""
    log_dir = os.path.join(out_dir, "_commits")
    if not path_exists(spark, log_dir):
        raise FileNotFoundError(f"no committed snapshot in {out_dir}")
    last = (
        spark.read.schema(SNAPSHOT_LOG).parquet(log_dir)
        .orderBy(F.desc("epoch"), F.desc("committed_at")).limit(1).collect()[0]
    )
    return spark.read.parquet(last["path"])


def run_available(query_builder, checkpoint: str):
    """Start a streaming write with an available-now trigger, wait for it to
    process everything present, and stop.  Progress is kept in ``checkpoint``
    so the next run resumes where this one ended."""
    q = query_builder.option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
    if q.exception() is not None:
        raise q.exception()
    return q
