"""Fraud rings: customers connected through shared devices.

Connected components of the customer-device graph by iterative minimum-label
propagation with pointer jumping, all as DataFrame joins and aggregates:

1. every customer starts with its own id as label;
2. a device takes the smallest label of its customers, and a customer the
   smallest label of its devices (two hops per round);
3. each customer then jumps to its label's label, which roughly halves the
   remaining distance on long chains.

Rounds repeat until no label changes; the label is then the smallest customer
id of the component.  Each round's labels are checkpointed to the session's
shared checkpoint folder, so plans stay short and a lost executor recomputes
one round, not the whole history.  Aggregates are partial on the map side, so
a device shared by very many customers, or a customer with very many
devices, never gathers in one task.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.functions.columns import strict_utc_timestamp
from vaultline.session import cut_lineage


def connected_components(edges: DataFrame) -> DataFrame:
    """Component label (smallest ``node`` id) for each node of a bipartite
    graph given as distinct ``(node, via)`` pairs.

    Labels only ever get smaller, so the rounds end by themselves."""
    labels = cut_lineage(edges.select("node").distinct().withColumn("label", F.col("node")))
    while True:
        via_label = edges.join(labels, "node").groupBy("via").agg(F.min("label").alias("label"))
        hop = cut_lineage(edges.join(via_label, "via").groupBy("node").agg(F.min("label").alias("label")))
        jumped = (
            hop.alias("a")
            .join(hop.alias("b"), F.col("a.label") == F.col("b.node"), "left")
            .select(F.col("a.node").alias("node"),
                    F.least(F.col("a.label"), F.coalesce(F.col("b.label"), F.col("a.label"))).alias("label"))
        )
        new = cut_lineage(jumped)
        changed = not new.join(labels.withColumnRenamed("label", "old"), "node").where(F.col("label") != F.col("old")).isEmpty()
        labels = new
        if not changed:
            return labels


def fraud_rings(fraud_raw: DataFrame) -> DataFrame:
    """Customers linked by using the same device in fraud events, in rings of
    two or more, with ring id (smallest member id), size and shared devices."""
    edges = (
        fraud_raw.where(F.col("customer_id").isNotNull() & F.col("device_id").isNotNull())
        .select(F.col("customer_id").alias("node"), F.col("device_id").alias("via"))
        .distinct()
    )
    edges = cut_lineage(edges)
    labels = connected_components(edges)
    sizes = labels.groupBy("label").agg(F.count(F.lit(1)).alias("Ring_Size"))
    shared = (
        edges.groupBy("via").agg(F.count(F.lit(1)).alias("users"), F.min("node").alias("node"))
        .where(F.col("users") >= 2)
        .join(labels, "node")
        .groupBy("label").agg(F.count(F.lit(1)).alias("Shared_Devices"))
    )
    return (
        labels.join(sizes, "label").where(F.col("Ring_Size") >= 2)
        .join(shared, "label", "left")
        .select(
            F.col("node").alias("Customer_Id"), F.col("label").alias("Ring_Id"), "Ring_Size",
            F.coalesce(F.col("Shared_Devices"), F.lit(0)).cast("long").alias("Shared_Devices"),
        )
    )


def shared_device_report(fraud_raw: DataFrame) -> DataFrame:
    """One row per device of the fraud events: its customers, events, amount
    and first and last event, and the ring that its customers belong to."""
    events = fraud_raw.dropDuplicates(["event_id"]).where(F.col("device_id").isNotNull())
    time = strict_utc_timestamp("timestamp")
    # first per device and customer, so that a busy device is summed up before it meets in one task
    used = events.groupBy("device_id", "customer_id").agg(
        F.count(F.lit(1)).alias("events"), F.sum("amount").alias("amount"), F.min(time).alias("first"), F.max(time).alias("last"))
    devices = used.groupBy("device_id").agg(
        F.count("customer_id").alias("Customers"), F.sum("events").alias("Events"), F.sum("amount").alias("Total_Amount"),
        F.min("first").alias("First_Event"), F.max("last").alias("Last_Event"), F.min("customer_id").alias("Customer_Id"))
    return devices.join(fraud_rings(fraud_raw).select("Customer_Id", "Ring_Id"), "Customer_Id", "left").select(
        F.col("device_id").alias("Device_Id"), "Customers", "Events", "Total_Amount", "First_Event", "Last_Event",
        (F.col("Customers") >= 2).alias("Links_Ring"), "Ring_Id")
