"""Incremental maintenance of gold tables from successive extracts.

``merge_daily_transactions`` folds each new ATM/POS extract into the gold
daily transaction summary instead of rebuilding it.  The stored state keeps,
besides the published columns, the count of non-null amounts (so averages can
be merged) and the ids of the transactions each merge added, so a
transaction is counted once across extracts and merging the same extract
again changes nothing.  Both are partitioned by transaction month, so a merge
touches only the months its new transactions fall in.

``customer_change_history`` keeps a type-2 history of customer attributes:
one row per customer version with its validity period.
"""

from __future__ import annotations

import datetime as dt
import os
from functools import reduce

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.operators.enrich import enrich_transactions
from vaultline.operators.silver import silver_table
from vaultline.operators.summaries import DAILY_KEYS
from vaultline.plans.lake import Lake

STATE_TABLE = "daily_transactions"
GOLD_TABLE = "atm_pos"

_SUMS = ["Daily_Transaction_Amount", "Amount_Sum", "Total_ATM_Withdrawals", "Total_POS_Purchases",
         "High_Value_Transactions", "Failed_Transactions", "Low_Balance_Alerts"]
_COUNTS = ["Daily_Transaction_Count", "Amount_Count"]

PUBLISHED = DAILY_KEYS + [
    "Daily_Transaction_Count", "Daily_Transaction_Amount", "Average_Transaction_Amount",
    "Total_ATM_Withdrawals", "Total_POS_Purchases", "High_Value_Transactions", "Failed_Transactions",
    "Low_Balance_Alerts",
]


def _partial_summary(txn: DataFrame) -> DataFrame:
    """Mergeable daily summary: sums and counts only, no averages."""
    t, a = F.col("Transaction_Type"), F.col("Amount")
    return txn.groupBy(*DAILY_KEYS).agg(
        F.count("Transaction_Id").alias("Daily_Transaction_Count"),
        F.sum(a).cast("long").alias("Daily_Transaction_Amount"),
        F.sum(a).cast("long").alias("Amount_Sum"),
        F.count(a).alias("Amount_Count"),
        F.sum(F.when(t == "ATM Withdrawal", a).otherwise(0)).cast("long").alias("Total_ATM_Withdrawals"),
        F.sum(F.when(t == "POS Purchase", a).otherwise(0)).cast("long").alias("Total_POS_Purchases"),
        F.sum("High_Value_Flag").cast("long").alias("High_Value_Transactions"),
        F.sum("Failed_Transaction_Flag").cast("long").alias("Failed_Transactions"),
        F.sum("Low_Balance_Alert").cast("long").alias("Low_Balance_Alerts"),
    )


def _add_nullable(a: F.Column, b: F.Column) -> F.Column:
    """Sum of two partial sums where null means 'no value seen'."""
    return F.when(a.isNull() & b.isNull(), F.lit(None)).otherwise(F.coalesce(a, F.lit(0)) + F.coalesce(b, F.lit(0)))


def merge_summaries(old: DataFrame, new: DataFrame) -> DataFrame:
    """Combine two partial summaries group by group (null keys match nulls)."""
    o, n = old.alias("o"), new.alias("n")
    cond = reduce(lambda x, y: x & y, [F.col(f"o.{k}").eqNullSafe(F.col(f"n.{k}")) for k in DAILY_KEYS])
    j = o.join(n, cond, "full")
    # a group comes from either side or both; its key is whichever side has it
    present_old = F.col("o.Daily_Transaction_Count").isNotNull()
    keys = [F.when(present_old, F.col(f"o.{k}")).otherwise(F.col(f"n.{k}")).alias(k) for k in DAILY_KEYS]
    sums = [_add_nullable(F.col(f"o.{c}"), F.col(f"n.{c}")).alias(c) for c in _SUMS]
    counts = [(F.coalesce(F.col(f"o.{c}"), F.lit(0)) + F.coalesce(F.col(f"n.{c}"), F.lit(0))).alias(c) for c in _COUNTS]
    return j.select(*keys, *counts, *sums)


def published_summary(state: DataFrame) -> DataFrame:
    """The gold daily summary columns from the mergeable state."""
    return state.withColumn(
        "Average_Transaction_Amount", F.try_divide(F.col("Amount_Sum"), F.col("Amount_Count")).cast("double")
    ).select(*PUBLISHED)


MONTH = "Txn_Month"
MERGE = "Merge_Id"


def _month(c: str) -> F.Column:
    return F.date_format(F.col(c), "yyyy-MM")


def _month_is(m: str | None) -> F.Column:
    return F.col(MONTH).isNull() if m is None else F.col(MONTH) == m


def _in_months(months) -> F.Column:
    return reduce(lambda a, b: a | b, [_month_is(m) for m in months], F.lit(False))


def _state_root(lake: Lake) -> str:
    return os.path.join(lake.root, "state", STATE_TABLE)


def current_parts(spark: SparkSession, lake: Lake) -> dict:
    """Month -> id of the merge holding that month's current summary rows."""
    state = lake.latest("state", STATE_TABLE)
    if state is None:
        return {}
    return {r["month"]: r["merge_id"] for r in spark.read.parquet(f"{state['path']}/_parts").collect()}


def _summary_rows(spark: SparkSession, lake: Lake, parts: dict) -> DataFrame:
    """Summary rows of the given (month -> merge id) partitions only."""
    keep = reduce(lambda a, b: a | b, [_month_is(m) & (F.col(MERGE) == t) for m, t in parts.items()])
    return spark.read.parquet(f"{_state_root(lake)}/summary").where(keep).drop(MONTH, MERGE)


def current_summary(spark: SparkSession, lake: Lake) -> DataFrame | None:
    """The whole mergeable state: every month's newest rows."""
    parts = current_parts(spark, lake)
    return _summary_rows(spark, lake, parts) if parts else None


def merge_daily_transactions(spark: SparkSession, lake: Lake, extract: DataFrame,
                             load_date: dt.date) -> DataFrame:
    """Merge one raw ATM/POS extract into the gold daily summary; returns the
    published summary after the merge.

    Only transactions whose id was never merged are added: the extract is
    cleaned like silver and anti-joined with the ids already merged, then
    summarised and combined with the stored state.  A group present in both
    ends with totals over all its rows, a new group is inserted, others keep
    their values.

    State rows and merged ids live in two append-only datasets partitioned by
    transaction month and merge id.  A merge reads, joins and rewrites only
    the months its new transactions fall in (ids are looked up in those
    months only, since a transaction's date never changes); other months stay
    where they are.  The merge's month manifest (month -> merge id) is
    committed by one log row, so a merge is all or nothing and partitions of
    an unfinished merge are never read; merging the same extract again finds
    nothing new and writes nothing."""
    root = _state_root(lake)
    txn = enrich_transactions(silver_table(extract, "atm_pos")).withColumn(MONTH, _month("Transaction_Date")).cache()
    merges = [os.path.basename(v["path"]) for v in lake.commits("state", STATE_TABLE).collect()]
    parts = current_parts(spark, lake)
    fresh = txn
    if merges:
        months_in_extract = [r[0] for r in txn.select(MONTH).distinct().collect()]
        seen = spark.read.parquet(f"{root}/ids").where(_in_months(months_in_extract) & F.col(MERGE).isin(merges))
        fresh = txn.join(seen.select("Transaction_Id"), "Transaction_Id", "left_anti")
    fresh = fresh.cache()
    months = [r[0] for r in fresh.select(MONTH).distinct().collect()]
    if not months:
        fresh.unpersist()
        txn.unpersist()
        if parts:
            return published_summary(current_summary(spark, lake))
        return published_summary(_partial_summary(fresh.limit(0)))
    delta = _partial_summary(fresh)
    touched = {m: parts[m] for m in months if m in parts}
    merged = delta if not touched else merge_summaries(_summary_rows(spark, lake, touched), delta)
    folder = lake.new_folder("state", STATE_TABLE, load_date)
    merge_id = os.path.basename(folder)
    fresh.select("Transaction_Id", MONTH).withColumn(MERGE, F.lit(merge_id)) \
        .write.mode("append").partitionBy(MONTH, MERGE).parquet(f"{root}/ids")
    merged.withColumn(MONTH, _month("Transaction_Date")).withColumn(MERGE, F.lit(merge_id)) \
        .write.mode("append").partitionBy(MONTH, MERGE).parquet(f"{root}/summary")
    fresh.unpersist()
    txn.unpersist()
    new_parts = {**parts, **{m: merge_id for m in months}}
    spark.createDataFrame(sorted(new_parts.items(), key=lambda kv: (kv[0] is None, kv[0] or "")),
                          "month string, merge_id string").coalesce(1).write.parquet(f"{folder}/_parts")
    summary = _summary_rows(spark, lake, new_parts)
    lake.commit("state", STATE_TABLE, load_date, "MERGE", folder, summary.count())
    gold_path, _ = lake.write(published_summary(summary), "gold", GOLD_TABLE, load_date)
    lake.point_catalog(GOLD_TABLE, gold_path)
    return spark.read.parquet(gold_path)


# --- type-2 customer history --------------------------------------------------------

HISTORY_TABLE = "customer_history"


def _row_hash(cols: list[str]) -> F.Column:
    return F.sha2(F.to_json(F.struct(*cols)), 256)


def customer_change_history(history: DataFrame | None, extract: DataFrame, load_date: dt.date,
                            key: str = "Customer_Id", attributes: list[str] | None = None) -> DataFrame:
    """Apply one customer extract to a type-2 history.

    History rows carry the key, the tracked attributes, Valid_From, Valid_To
    (null while current), Is_Current and Version.  A changed customer closes
    its current row on ``load_date`` and opens a new version; a customer
    missing from the extract is closed; a new customer opens version 1;
    unchanged customers keep their row.  One join on the key per extract."""
    attributes = attributes or [c for c in extract.columns if c != key]
    ext = extract.select(key, *attributes).withColumn("_h", _row_hash(attributes))
    d = F.lit(load_date)
    if history is None:
        return ext.select(key, *attributes, d.alias("Valid_From"), F.lit(None).cast("date").alias("Valid_To"),
                          F.lit(True).alias("Is_Current"), F.lit(1).alias("Version"))
    closed = history.where(~F.col("Is_Current"))
    # customers that left and come back continue their version numbers
    last_closed = closed.groupBy(key).agg(F.max("Version").alias("_closed_version"))
    cur = history.where(F.col("Is_Current")).withColumn("_h", _row_hash(attributes))
    ext = ext.join(last_closed, key, "left")
    j = cur.alias("c").join(ext.alias("e"), F.col(f"c.{key}") == F.col(f"e.{key}"), "full")
    in_cur, in_ext = F.col(f"c.{key}").isNotNull(), F.col(f"e.{key}").isNotNull()
    same = in_cur & in_ext & (F.col("c._h") == F.col("e._h"))

    def cur_row(valid_to, is_current):
        return F.struct(*[F.col(f"c.{k}").alias(k) for k in [key, *attributes]],
                        F.col("c.Valid_From").alias("Valid_From"), valid_to.cast("date").alias("Valid_To"),
                        F.lit(is_current).alias("Is_Current"), F.col("c.Version").alias("Version"))

    new_row = F.struct(*[F.col(f"e.{k}").alias(k) for k in [key, *attributes]],
                       d.alias("Valid_From"), F.lit(None).cast("date").alias("Valid_To"),
                       F.lit(True).alias("Is_Current"),
                       (F.coalesce(F.col("c.Version"), F.col("e._closed_version"), F.lit(0)) + 1).alias("Version"))
    rows = F.when(same, F.array(cur_row(F.col("c.Valid_To"), True))).when(
        in_cur & in_ext, F.array(cur_row(d, False), new_row)
    ).when(in_cur, F.array(cur_row(d, False))).otherwise(F.array(new_row))
    changed = j.select(F.inline(rows))
    return closed.unionByName(changed)


def apply_customer_extract(spark: SparkSession, lake: Lake, extract: DataFrame, load_date: dt.date,
                           key: str = "Customer_Id") -> DataFrame:
    """Fold one extract into the lake's customer history and return the new history."""
    prev = lake.latest("history", HISTORY_TABLE)
    history = spark.read.parquet(prev["path"]) if prev is not None else None
    path, _ = lake.write(customer_change_history(history, extract, load_date, key), "history", HISTORY_TABLE, load_date)
    return spark.read.parquet(path)
