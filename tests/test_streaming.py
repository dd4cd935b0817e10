"""Streaming jobs fed file by file, stopped and restarted from their
checkpoint; the final tables equal the batch results."""

import os
import uuid

from pyspark.sql import functions as F

from sqlcheck import assert_same
from vaultline.operators import summaries
from vaultline.operators.silver import SILVER_FRAUD_SQL
from vaultline.sources.raw import read_raw
from vaultline.sources.schemas import RAW_SCHEMAS
from vaultline.streaming import fraud, logins


def _two_runs(spark, source, table, job, scratch):
    root = os.path.join(scratch, f"stream-{uuid.uuid4().hex[:8]}")
    raw = read_raw(spark, source, table)
    halves = raw.randomSplit([1.0, 1.0], seed=5)
    out, ckpt = os.path.join(root, "out"), os.path.join(root, "ckpt")
    halves[0].repartition(3).write.parquet(os.path.join(root, "feed", "a"))
    job(spark, os.path.join(root, "feed", "*"), out, ckpt, max_files_per_trigger=1)
    # the second half repeats some rows of the first, as replays do
    halves[1].unionByName(halves[0].limit(50)).repartition(3).write.parquet(os.path.join(root, "feed", "b"))
    return job(spark, os.path.join(root, "feed", "*"), out, ckpt, max_files_per_trigger=2)


def test_fraud_to_silver_survives_restart(spark, sf_small, scratch):
    df = _two_runs(spark, sf_small, "fraud_events", fraud.fraud_to_silver, scratch)
    assert_same(df, sf_small, SILVER_FRAUD_SQL)


def test_fraud_by_day_survives_restart(spark, sf_small, scratch):
    df = _two_runs(spark, sf_small, "fraud_events", fraud.fraud_by_day, scratch)
    assert_same(df, sf_small, summaries.FRAUD_BY_DAY_SQL)


def test_high_risk_alerts(spark, odd_dir, scratch):
    df = _two_runs(spark, odd_dir, "fraud_events", fraud.high_risk_alerts, scratch)
    assert_same(df, odd_dir, fraud.HIGH_RISK_ALERTS_SQL)


def test_failed_login_alerts(spark, sf_small, scratch):
    df = _two_runs(spark, sf_small, "digital_logs", logins.failed_login_alerts, scratch)
    assert_same(df, sf_small, logins.FAILED_LOGIN_ALERTS_SQL)


def test_alert_window_edges(spark, scratch):
    # made-up login rows for the test: three failures inside one 15-minute
    # window, two more straddling the next window edge, one exact repeat
    rows = [
        ("L1", "C1", "2025-01-01 10:00:00", "FAILED"), ("L2", "C1", "2025-01-01 10:07:00", " failed "),
        ("L3", "C1", "2025-01-01 10:14:59", "Failed"), ("L3", "C1", "2025-01-01 10:14:59", "Failed"),
        ("L4", "C1", "2025-01-01 10:15:00", "FAILED"), ("L5", "C1", "2025-01-01 10:29:59", "FAILED"),
        ("L6", "C2", "2025-01-01 10:01:00", "SUCCESS"), ("L7", None, "2025-01-01 10:01:00", "FAILED"),
        ("L8", "C2", "bad", "FAILED"),
    ]
    cols = ["log_id", "customer_id", "login_time", "status"]
    df = spark.createDataFrame(rows, cols)
    for f in RAW_SCHEMAS["digital_logs"].fields:
        if f.name not in cols:
            df = df.withColumn(f.name, F.lit(None).cast("string"))
    root = os.path.join(scratch, f"edge-{uuid.uuid4().hex[:8]}")
    df.select(*RAW_SCHEMAS["digital_logs"].fieldNames()).write.parquet(os.path.join(root, "feed", "a"))
    out = logins.failed_login_alerts(spark, os.path.join(root, "feed", "*"), os.path.join(root, "o"),
                                     os.path.join(root, "c"))
    got = [(r["Customer_Id"], str(r["Window_Start"]), r["Failed_Logins"]) for r in out.collect()]
    assert got == [("C1", "2025-01-01 10:00:00", 3)]


def test_high_risk_alert_windows(spark, scratch):
    # made-up fraud events for the test: three high scores in one ten-minute
    # window (one replayed), a fourth in the next window, low scores ignored
    rows = [
        ("E1", "C9", "T1", 100, "D1", "ip", 80, "2025-05-01 08:00:00", None),
        ("E2", "C9", "T2", 200, "D1", "ip", 95, "2025-05-01 08:09:59", None),
        ("E3", "C9", "T3", None, "D1", "ip", 81, "2025-05-01 08:05:00", None),
        ("E3", "C9", "T3", None, "D1", "ip", 81, "2025-05-01 08:05:00", None),
        ("E4", "C9", "T4", 400, "D1", "ip", 99, "2025-05-01 08:10:00", None),
        ("E5", "C9", "T5", 500, "D1", "ip", 79, "2025-05-01 08:01:00", None),
        ("E6", "C8", "T6", 600, "D2", "ip", None, "2025-05-01 08:01:00", None),
    ]
    root = os.path.join(scratch, f"risk-{uuid.uuid4().hex[:8]}")
    spark.createDataFrame(rows, RAW_SCHEMAS["fraud_events"]).write.parquet(os.path.join(root, "feed", "a"))
    out = fraud.high_risk_alerts(spark, os.path.join(root, "feed", "*"), os.path.join(root, "o"),
                                 os.path.join(root, "c"))
    got = [(r["Customer_Id"], str(r["Window_Start"]), str(r["Window_End"]), r["High_Risk_Events"], r["Total_Amount"])
           for r in out.collect()]
    assert got == [("C9", "2025-05-01 08:00:00", "2025-05-01 08:10:00", 3, 300)]


def test_each_alert_is_written_once(spark, scratch):
    # made-up fraud events in three batches: an alert, an unrelated event, one more event of the alert
    def event(i, customer, minute):
        return (i, customer, None, 10, None, None, 90, f"2025-05-01 08:0{minute}:00", None)

    root = os.path.join(scratch, f"once-{uuid.uuid4().hex[:8]}")
    batches = [[event(f"{c}{i}", c, i) for c in ("A", "B") for i in range(3)], [event("C0", "C", 1), event("A0", "A", 0)], [event("A3", "A", 4)]]
    for n, rows in enumerate(batches):
        spark.createDataFrame(rows, RAW_SCHEMAS["fraud_events"]).coalesce(1).write.parquet(os.path.join(root, "feed", str(n)))
        alerts = fraud.high_risk_alerts(spark, os.path.join(root, "feed", "*"), os.path.join(root, "out"), os.path.join(root, "ckpt"))
    assert {(r["Customer_Id"], r["High_Risk_Events"]) for r in alerts.collect()} == {("A", 4), ("B", 3)} and alerts.count() == 2
    written = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").schema("Customer_Id string, High_Risk_Events long, _epoch int").parquet(
        *[os.path.join(root, "out", name) for name in os.listdir(os.path.join(root, "out")) if name.startswith("epoch=")])
    assert sorted(tuple(r) for r in written.collect()) == [("A", 3, 0), ("A", 4, 2), ("B", 3, 0)]


def test_stop_mid_stream_then_resume(spark, odd_dir, scratch):
    import time

    from vaultline.streaming.feeds import read_feed

    root = os.path.join(scratch, f"midstop-{uuid.uuid4().hex[:8]}")
    raw = read_raw(spark, odd_dir, "fraud_events")
    for i, part in enumerate(raw.randomSplit([1.0] * 5, seed=11)):
        part.coalesce(1).write.parquet(os.path.join(root, "feed", f"chunk-{i}"))
    feed, out, ckpt = os.path.join(root, "feed", "*"), os.path.join(root, "out"), os.path.join(root, "ckpt")
    stream = fraud.silver_fraud_stream(read_feed(spark, feed, "fraud_events", max_files_per_trigger=1))
    q = (stream.writeStream.format("parquet").option("path", out).option("checkpointLocation", ckpt)
         .outputMode("append").trigger(processingTime="1 second").start())
    deadline = time.time() + 120
    while time.time() < deadline and not any(p.get("numInputRows", 0) > 0 for p in q.recentProgress):
        time.sleep(0.2)
    q.stop()
    done_before = len(q.recentProgress)
    assert done_before >= 1
    df = fraud.fraud_to_silver(spark, feed, out, ckpt, max_files_per_trigger=2)
    assert_same(df, odd_dir, SILVER_FRAUD_SQL)
