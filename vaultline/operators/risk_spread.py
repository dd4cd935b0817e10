"""Fraud risk that spreads between customers who share devices or IP addresses.

A customer's score is partly the mean score of its own events and partly that of
its marks, which is the mean of the scores of the customers behind them.  These
equations are solved by Chebyshev iteration, whose steps cost as much as plain
averaging but gain about twice as many digits.  The largest difference between
both sides of the equations bounds the error, so the steps stop by a proof.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.session import cut_lineage


def spread_fraud_risk(events: DataFrame, damping: float = 0.5, tolerance: float = 0.0005) -> DataFrame:
    """``Customer_Id, Own_Score, Spread_Score`` for every customer in ``events``.

    ``events`` holds each fraud event once (``customer_id, fraud_score, device_id,
    ip``).  ``damping`` is the part of the score that comes from others.  Scores
    are within ``tolerance`` of the solution, as a share of the smallest positive one.
    """
    events = events.where("customer_id is not null")
    kinds = [F.when(F.col(kind).isNotNull(), F.struct(F.lit(kind).alias("kind"), F.col(kind).alias("value"))) for kind in ("device_id", "ip")]
    links = cut_lineage(events.select("customer_id", F.explode(F.array(*kinds)).alias("mark")).where("mark is not null").groupBy("customer_id", "mark").agg(F.count("*").alias("weight")))
    # a mark of one customer only gives back that customer's score, so it needs no place in the iteration
    marks = links.groupBy("mark").agg(F.sum("weight").alias("mark_weight"), F.count("*").alias("customers")).where("customers > 1").drop("customers")
    shared = cut_lineage(links.join(marks, "mark"))
    own = events.groupBy("customer_id").agg(F.coalesce(F.avg("fraud_score"), F.lit(0.0)).alias("own"))
    weights = links.groupBy("customer_id").agg(F.sum("weight").alias("all_weight"))
    own_marks = shared.groupBy("customer_id").agg(F.sum("weight").alias("shared_weight"))
    state = cut_lineage(own.join(weights, "customer_id", "left").join(own_marks, "customer_id", "left").select(
        "customer_id", "own", "all_weight", F.coalesce("shared_weight", F.lit(0)).alias("shared_weight"), F.col("own").alias("x"), F.col("own").alias("x_before")))
    low, high = state.agg(F.min("own"), F.max("own")).first()

    middle = 2 / (2 - damping)
    reach = damping / (2 - damping)
    factor = 1.0
    while True:
        scores = shared.join(state.select("customer_id", "x"), "customer_id").groupBy("mark").agg((F.sum(F.col("weight") * F.col("x")) / F.first("mark_weight")).alias("score"))
        received = shared.select("customer_id", "mark", "weight").join(scores, "mark").groupBy("customer_id").agg(F.sum(F.col("weight") * F.col("score")).alias("received"))
        others = (F.coalesce("received", F.lit(0.0)) + (F.col("all_weight") - F.col("shared_weight")) * F.col("x")) / F.col("all_weight")
        gap = F.coalesce((1 - damping) * F.col("own") + damping * others - F.col("x"), F.lit(0.0))
        step = cut_lineage(state.join(received, "customer_id", "left").withColumn("gap", gap).drop("received"))
        error, least = step.agg(F.max(F.abs("gap")) / (1 - damping), F.min(F.when(F.col("x") > 0, F.col("x")))).first()
        if error is None or error <= tolerance * (least or 0.0):
            break
        new = factor * (middle * F.col("gap") + F.col("x") - F.col("x_before")) + F.col("x_before")
        state = step.select("customer_id", "own", "all_weight", "shared_weight", new.alias("x"), F.col("x").alias("x_before"))
        factor = 1 / (1 - reach**2 / 2) if factor == 1.0 else 1 / (1 - reach**2 * factor / 4)
    inside = F.greatest(F.least(F.col("x"), F.lit(high)), F.lit(low))
    return step.select(F.col("customer_id").alias("Customer_Id"), F.col("own").alias("Own_Score"), inside.alias("Spread_Score"))
