"""Transactions laid out by customer and date together.

The table is cut into equal ranges of customers, and each of these into equal
ranges of dates.  With n files, a customer's rows lie in about the square root
of n files, and so do a day's; the value ranges in the files' footers let a
reader skip the others.  A customer or a day with very many rows is split.
"""

from __future__ import annotations

import datetime as dt
import math

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.plans.lake import Lake

#: Steps within a day that split its rows evenly.
STEPS = 1 << 20


def customer_order() -> Column:
    return F.struct(F.coalesce("Customer_Id", F.lit("")).alias("c"), F.xxhash64("Transaction_Id").alias("t"))


def date_order() -> Column:
    day = F.coalesce(F.unix_date("Transaction_Date"), F.lit(-1_000_000)).cast("long")
    return day * STEPS + F.pmod(F.xxhash64("Transaction_Id", F.lit(1)), F.lit(STEPS))


def with_cell(rows: DataFrame, side: int) -> DataFrame:
    """``rows`` with ``cell``: a number below ``side`` squared for each customer and date range."""
    # only the bounds of the ranges reach the driver
    ranges = rows.select(customer_order().alias("k")).repartitionByRange(side, "k").groupBy(F.spark_partition_id().alias("p")).agg(F.min("k").alias("low"))
    lows = sorted((r["low"]["c"], r["low"]["t"]) for r in ranges.collect())[1:]
    after = [(customer_order() >= F.struct(F.lit(c).alias("c"), F.lit(t).alias("t"))).cast("int") for c, t in lows]
    banded = rows.withColumn("band", sum(after, F.lit(0)))
    shares = [i / side for i in range(1, side)]
    cuts = {r["band"]: r["cuts"] for r in banded.groupBy("band").agg(F.percentile_approx(date_order(), shares or [0.5], 100_000).alias("cuts")).collect()}
    by_band = F.array(*[F.array(*[F.lit(cut).cast("long") for cut in cuts.get(band, [0])]) for band in range(side)])
    date_range = F.size(F.filter(F.get(by_band, F.col("band")), lambda cut: cut < date_order())) if side > 1 else F.lit(0)
    return banded.withColumn("cell", F.col("band") * side + date_range).drop("band")


def cluster_transactions(lake: Lake, rows: DataFrame, load_date: dt.date, files: int = 64) -> str:
    """Write cleaned transactions to about ``files`` files and commit them; returns the folder."""
    path = lake.new_folder("clustered", "atm_pos", load_date)
    with_cell(rows, max(1, round(math.sqrt(files)))).repartition("cell").write.partitionBy("cell").parquet(path)
    stored = read_clustered(lake, path, rows)
    lake.commit("clustered", "atm_pos", load_date, "CLUSTER", path, stored.count())
    return path


def read_clustered(lake: Lake, path: str, like: DataFrame) -> DataFrame:
    """The stored rows with the columns of ``like``."""
    return lake.spark.read.schema(like.schema).option("recursiveFileLookup", "true").parquet(path)


def file_ranges(stored: DataFrame) -> DataFrame:
    """One row per file with its rows and the first and last customer and date in it."""
    path = F.col("_metadata.file_path")
    return stored.select(F.regexp_extract(path, "[^/]+/[^/]+$", 0).alias("File"), "Customer_Id", "Transaction_Date").groupBy("File").agg(
        F.count("*").alias("Rows"), F.min("Customer_Id").alias("First_Customer_Id"), F.max("Customer_Id").alias("Last_Customer_Id"),
        F.min("Transaction_Date").alias("First_Date"), F.max("Transaction_Date").alias("Last_Date"))
