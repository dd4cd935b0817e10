"""Streaming jobs over the fraud event feed.

Replays of an event are exact copies, so every job drops repeated
``event_id`` values with streaming deduplication.  No watermark is set, so late
events are never dropped; the deduplication state keeps every id seen (keyed and
spread across the shuffle partitions; a RocksDB state store keeps it off the
heap on large feeds).
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.columns import strict_utc_timestamp
from vaultline.operators.silver import SILVER_SQL, silver_columns
from vaultline.operators.summaries import FRAUD_BY_DAY_SQL
from vaultline.streaming.feeds import change_writer, read_changes, read_feed, read_snapshot, run_available, snapshot_writer


def distinct_events(raw: DataFrame) -> DataFrame:
    """The feed with replays of an event id dropped (see the module notes)."""
    return raw.dropDuplicates(["event_id"])


def silver_fraud_stream(raw: DataFrame) -> DataFrame:
    """Streaming form of the silver fraud table: one row per event id."""
    return distinct_events(raw).select(*silver_columns("fraud_events"))


def fraud_to_silver(spark: SparkSession, feed_dir: str, table_dir: str, checkpoint: str,
                    fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Ingest all files now in the feed folder into the silver fraud table and
    return the table.  The file sink commits each batch once; a rerun with the
    same checkpoint continues after the last committed batch."""
    stream = silver_fraud_stream(read_feed(spark, feed_dir, "fraud_events", fmt, max_files_per_trigger))
    run_available(stream.writeStream.format("parquet").option("path", table_dir).outputMode("append"), checkpoint)
    return spark.read.parquet(table_dir)


def fraud_by_day_stream(raw: DataFrame) -> DataFrame:
    """Running per-day totals; a late event updates its own day."""
    events = distinct_events(raw).select(
        F.when(strict_utc_timestamp("timestamp").isNotNull(), F.to_date(F.substring("timestamp", 1, 10))).alias("Date"),
        "event_id", "amount", "fraud_score",
    )
    return events.groupBy("Date").agg(
        F.count("event_id").alias("Fraud_Events"),
        F.sum("amount").alias("Fraud_Amount"),
        F.avg("fraud_score").alias("Avg_Fraud_Score"),
    )


def fraud_by_day(spark: SparkSession, feed_dir: str, out_dir: str, checkpoint: str,
                 fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Per-day totals of all files now in the feed folder, kept as a committed
    snapshot that every micro-batch replaces."""
    agg = fraud_by_day_stream(read_feed(spark, feed_dir, "fraud_events", fmt, max_files_per_trigger))
    run_available(agg.writeStream.outputMode("complete").foreachBatch(snapshot_writer(out_dir)), checkpoint)
    return read_snapshot(spark, out_dir)


def high_risk_alerts_stream(raw: DataFrame, min_score: int = 80, min_events: int = 3,
                            window: str = "10 minutes") -> DataFrame:
    """Customers with ``min_events`` or more events scoring ``min_score`` or
    more within one fixed event-time window."""
    t = strict_utc_timestamp("timestamp")
    hot = raw.where(
        F.col("customer_id").isNotNull() & t.isNotNull() & F.col("fraud_score").isNotNull()
        & (F.col("fraud_score") >= min_score)
    ).dropDuplicates(["event_id"]).withColumn("t", t)
    agg = hot.groupBy(F.col("customer_id").alias("Customer_Id"), F.window("t", window).alias("w")).agg(
        F.count(F.lit(1)).alias("High_Risk_Events"), F.sum("amount").alias("Total_Amount")
    )
    return agg.where(F.col("High_Risk_Events") >= min_events).select(
        "Customer_Id", F.col("w.start").alias("Window_Start"), F.col("w.end").alias("Window_End"),
        "High_Risk_Events", "Total_Amount",
    )


def high_risk_alerts(spark: SparkSession, feed_dir: str, out_dir: str, checkpoint: str,
                     fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """All alerts so far.  Each batch writes only alerts that are new or whose counts changed."""
    alerts = high_risk_alerts_stream(read_feed(spark, feed_dir, "fraud_events", fmt, max_files_per_trigger))
    run_available(alerts.writeStream.outputMode("update").foreachBatch(change_writer(out_dir)), checkpoint)
    return read_changes(spark, out_dir, ["Customer_Id", "Window_Start"])


# DuckDB statements of the final results after the whole feed.

FRAUD_TO_SILVER_SQL = SILVER_SQL["fraud_events"]
STREAM_FRAUD_BY_DAY_SQL = FRAUD_BY_DAY_SQL
HIGH_RISK_ALERTS_SQL = """
WITH e AS (
  SELECT DISTINCT event_id, customer_id, amount,
    CASE WHEN regexp_full_match("timestamp", '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      THEN try_strptime("timestamp", '%Y-%m-%d %H:%M:%S') END AS t
  FROM fraud_events WHERE fraud_score >= 80 AND customer_id IS NOT NULL)
SELECT customer_id AS Customer_Id, time_bucket(INTERVAL 10 MINUTE, t) AS Window_Start,
  time_bucket(INTERVAL 10 MINUTE, t) + INTERVAL 10 MINUTE AS Window_End,
  count(*) AS High_Risk_Events, sum(amount)::bigint AS Total_Amount
FROM e WHERE t IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) >= 3
"""
