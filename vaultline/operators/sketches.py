"""Approximate aggregates: mergeable sketches instead of exact distinct or sorts.

Distinct counts use the Apache DataSketches HLL sketch (``hll_sketch_agg``):
a group with few values is kept as a compact list of 26-bit hash coupons,
practically exact, and only a group with many values turns into a dense
HLL array of ``2^lgK`` registers (relative error about ``1.04 / 2^(lgK/2)``).
Quantiles use the Greenwald-Khanna summary (``percentile_approx``).  All keep
a bounded buffer per group that is built on the map side and merged after the
shuffle, so neither a hot group nor a large one ever needs all its values in
one place, and small groups ship only a few bytes.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.functions.time import utc_date
from vaultline.operators.silver import LOGIN_COLUMNS, SILVER_SQL, silver_sql


def distinct_estimate(c: str, lg_k: int) -> F.Column:
    """Estimated number of distinct non-null values of ``c`` in a group (0 if none)."""
    return F.coalesce(F.hll_sketch_estimate(F.hll_sketch_agg(c, lg_k)), F.lit(0)).cast("long")


def approx_distinct_devices_per_customer(fraud_raw: DataFrame, lg_k: int = 14) -> DataFrame:
    """Estimated distinct non-null devices in each customer's fraud events
    (about 0.8% relative error once a customer has thousands of devices)."""
    return fraud_raw.where(F.col("customer_id").isNotNull()).groupBy(
        F.col("customer_id").alias("Customer_Id")
    ).agg(distinct_estimate("device_id", lg_k).alias("Approx_Devices"))


def approx_daily_active_customers(sessions: DataFrame, lg_k: int = 16) -> DataFrame:
    """Estimated distinct customers logging in per UTC calendar day (about
    0.4% relative error on busy days, exact on quiet ones)."""
    s = sessions.where(F.col("Customer_Id").isNotNull() & F.col("Login_Time").isNotNull())
    return s.groupBy(utc_date("Login_Time").alias("Login_Date")).agg(
        distinct_estimate("Customer_Id", lg_k).alias("Approx_Customers")
    )


def approx_fraud_score_quantiles(fraud: DataFrame, accuracy: int = 10000) -> DataFrame:
    """Per day: scored events and approximate median and 95th percentile score."""
    s = fraud.where(F.col("Fraud_Score").isNotNull())
    q = F.percentile_approx("Fraud_Score", [0.5, 0.95], accuracy)
    return s.groupBy("Date").agg(F.count(F.lit(1)).alias("Events"), q.alias("q")).select(
        "Date", "Events", F.col("q")[0].alias("P50_Score"), F.col("q")[1].alias("P95_Score")
    )


# Exact results for checking the estimates against their allowed error.

EXACT_DISTINCT_DEVICES_SQL = """
SELECT customer_id AS Customer_Id, count(DISTINCT device_id) AS Devices
FROM fraud_events WHERE customer_id IS NOT NULL GROUP BY 1
"""

EXACT_DAILY_ACTIVE_CUSTOMERS_SQL = f"""
SELECT Login_Time::date AS Login_Date, count(DISTINCT Customer_Id) AS Customers
FROM ({silver_sql('digital_logs', LOGIN_COLUMNS)}) WHERE Customer_Id IS NOT NULL AND Login_Time IS NOT NULL GROUP BY 1
"""

DAILY_SCORES_SQL = f"""
SELECT Date, list(Fraud_Score ORDER BY Fraud_Score) AS scores
FROM ({SILVER_SQL['fraud_events']}) WHERE Fraud_Score IS NOT NULL GROUP BY Date
"""
