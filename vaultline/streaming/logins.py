"""Streaming alert on bursts of failed logins."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions.columns import strict_utc_timestamp
from vaultline.streaming.feeds import change_writer, read_changes, read_feed, run_available


def failed_login_alerts_stream(raw: DataFrame, min_failures: int = 3, window: str = "15 minutes") -> DataFrame:
    """Customers failing to log in ``min_failures`` or more times within one
    fixed window.  Exact repeated rows count once; failures are status
    'FAILED' in any case, trimmed.  Only failure rows enter the
    deduplication state."""
    t = strict_utc_timestamp("login_time")
    failed = raw.where(
        (F.upper(F.trim(F.col("status"))) == "FAILED") & F.col("customer_id").isNotNull() & t.isNotNull()
    ).dropDuplicates().withColumn("t", t)
    agg = failed.groupBy(F.col("customer_id").alias("Customer_Id"), F.window("t", window).alias("w")).agg(
        F.count(F.lit(1)).alias("Failed_Logins")
    )
    return agg.where(F.col("Failed_Logins") >= min_failures).select(
        "Customer_Id", F.col("w.start").alias("Window_Start"), F.col("w.end").alias("Window_End"), "Failed_Logins"
    )


def failed_login_alerts(spark: SparkSession, feed_dir: str, out_dir: str, checkpoint: str,
                        fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """All alerts so far.  Each batch writes only alerts that are new or whose counts changed."""
    alerts = failed_login_alerts_stream(read_feed(spark, feed_dir, "digital_logs", fmt, max_files_per_trigger))
    run_available(alerts.writeStream.outputMode("update").foreachBatch(change_writer(out_dir)), checkpoint)
    return read_changes(spark, out_dir, ["Customer_Id", "Window_Start"])


# DuckDB statement of the final result after the whole feed.

FAILED_LOGIN_ALERTS_SQL = """
WITH f AS (
  SELECT DISTINCT *, CASE WHEN regexp_full_match(login_time, '[0-9]{4}-[0-9]{2}-[0-9]{2} [0-9]{2}:[0-9]{2}:[0-9]{2}')
      THEN try_strptime(login_time, '%Y-%m-%d %H:%M:%S') END AS t
  FROM digital_logs WHERE upper(trim(status)) = 'FAILED' AND customer_id IS NOT NULL)
SELECT customer_id AS Customer_Id, time_bucket(INTERVAL 15 MINUTE, t) AS Window_Start,
  time_bucket(INTERVAL 15 MINUTE, t) + INTERVAL 15 MINUTE AS Window_End, count(*) AS Failed_Logins
FROM f WHERE t IS NOT NULL GROUP BY 1, 2, 3 HAVING count(*) >= 3
"""
