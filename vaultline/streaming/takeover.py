"""Streaming alert on account takeovers: a high-risk fraud event soon after a failed login.

Fraud events and failed logins wait for each other in a stream-stream join, in
whichever order and however late they arrive; no watermark is set, so neither is
ever dropped.  Each match is written once, by the exactly-once file sink.  An
alert is the summary of an event's matches, so a late login raises its count
without a second alert.

Both sides meet by customer and clock hour.  A failed login goes to its own hour and to
the hours that its effect reaches into, so that one customer's history spreads
over many state partitions.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.functions import duck_sql as q
from vaultline.functions.columns import strict_utc_timestamp
from vaultline.streaming.feeds import read_feed, run_available

MATCH = "Source_Table string, Event_Id string, Customer_Id string, Event_Time timestamp, Fraud_Score bigint, Login_Time timestamp"


def high_risk_events(feed: DataFrame, source: str, min_score: int) -> DataFrame:
    """Distinct fraud events with at least ``min_score``."""
    time = strict_utc_timestamp("timestamp")
    rows = feed.where((F.col("fraud_score") >= min_score) & F.col("customer_id").isNotNull() & time.isNotNull()).dropDuplicates(["event_id"])
    return rows.select(
        F.lit(source).alias("Source_Table"), F.col("event_id").alias("Event_Id"), F.col("customer_id").alias("Customer_Id"),
        time.alias("Event_Time"), F.col("fraud_score").alias("Fraud_Score"))


def failed_logins(feed: DataFrame) -> DataFrame:
    """``login_customer, Login_Time`` of each failed login; exact repeated rows count once."""
    time = strict_utc_timestamp("login_time")
    rows = feed.where((F.upper(F.trim("status")) == "FAILED") & F.col("customer_id").isNotNull() & time.isNotNull()).dropDuplicates()
    return rows.select(F.col("customer_id").alias("login_customer"), time.alias("Login_Time"))


def takeover_matches(events: DataFrame, logins: DataFrame, minutes: int = 60) -> DataFrame:
    """Each event with each failed login of the same customer in the ``minutes`` before it."""
    reach = F.sequence(F.lit(0), F.lit(-(-minutes // 60)))
    hour = F.floor(F.unix_timestamp("Login_Time") / 3600)
    waiting = logins.withColumn("login_hour", F.explode(F.transform(reach, lambda ahead: hour + ahead)))
    soon = F.col("Login_Time").between(F.col("Event_Time") - F.make_dt_interval(mins=F.lit(minutes)), F.col("Event_Time"))
    same = (F.col("Customer_Id") == F.col("login_customer")) & (F.floor(F.unix_timestamp("Event_Time") / 3600) == F.col("login_hour"))
    return events.join(waiting, same & soon).select(*events.columns, "Login_Time")


def takeover_alerts(spark: SparkSession, fraud_feeds: dict[str, str], login_feed: str, out_dir: str, checkpoint: str,
                    min_score: int = 80, fmt: str = "parquet", max_files_per_trigger: int | None = None) -> DataFrame:
    """Match all files now in the feeds and return one row per alert so far.

    ``fraud_feeds`` gives the folder of each source table.  A rerun with the same
    checkpoint goes on after the last finished batch."""
    events = None
    for source, folder in fraud_feeds.items():
        part = high_risk_events(read_feed(spark, folder, "fraud_events", fmt, max_files_per_trigger), source, min_score)
        events = part if events is None else events.unionByName(part)
    logins = failed_logins(read_feed(spark, login_feed, "digital_logs", fmt, max_files_per_trigger))
    run_available(takeover_matches(events, logins).writeStream.format("parquet").option("path", out_dir).outputMode("append"), checkpoint)
    return alerts(spark.read.schema(MATCH).parquet(out_dir))


def alerts(matches: DataFrame) -> DataFrame:
    """One row per event with the number and the latest of its failed logins."""
    return matches.groupBy("Source_Table", "Event_Id", "Customer_Id", "Event_Time", "Fraud_Score").agg(
        F.count("*").alias("Failed_Logins"), F.max("Login_Time").alias("Last_Failed_Login"))


# DuckDB statement of the alerts after all feeds.
_EVENTS = " UNION ".join(
    f"SELECT DISTINCT '{t}' AS src, event_id, customer_id, fraud_score, {q.strict_timestamp(chr(34) + 'timestamp' + chr(34))} AS event_at FROM {t} WHERE fraud_score >= 80"
    for t in ("fraud_events", "partner_fraud_events"))
TAKEOVER_ALERTS_SQL = f"""
WITH e AS ({_EVENTS}),
f AS (SELECT DISTINCT *, {q.strict_timestamp('login_time')} AS failed_at FROM digital_logs WHERE upper(trim(status)) = 'FAILED')
SELECT src AS Source_Table, event_id AS Event_Id, e.customer_id AS Customer_Id, event_at AS Event_Time, fraud_score AS Fraud_Score,
  count(*) AS Failed_Logins, max(failed_at) AS Last_Failed_Login
FROM e JOIN f ON e.customer_id = f.customer_id AND failed_at BETWEEN event_at - INTERVAL 60 MINUTE AND event_at GROUP BY ALL
"""
