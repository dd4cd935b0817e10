"""Distinct active customers of any period, from one stored summary for each day.

A day's summary is an HLL sketch of its customers, of bounded size.  Sketches
merge without counting anybody twice, so new rows only add files, adding the
same rows again changes nothing, and a period needs no second look at the logs.
Two overlapping stretches whose length is a power of two cover any period; these
stretches are merged once and shared by all periods.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from vaultline.session import cut_lineage

#: 2^15 registers: a relative error of about 0.6%.
LG_K = 15
PERIOD_DAYS = (1, 7, 30, 90)
SUMMARY = "day date, sketch binary"


def add_active_days(activity: DataFrame, folder: str) -> None:
    """Add rows of ``customer_id, day`` to the daily summaries in ``folder``."""
    days = activity.where("customer_id is not null and day is not null").groupBy("day").agg(F.hll_sketch_agg("customer_id", LG_K).alias("sketch"))
    days.write.mode("append").parquet(folder)


def usual_periods(days: DataFrame) -> DataFrame:
    """``Period_End, Days``: the periods of ``PERIOD_DAYS`` that end on each day with an active customer."""
    return days.select(F.col("day").alias("Period_End"), F.explode(F.array(*map(F.lit, PERIOD_DAYS))).alias("Days"))


def active_customers(spark: SparkSession, folder: str, periods: DataFrame | None = None) -> DataFrame:
    """``Period_End, Days, Approx_Customers`` for each of ``periods`` (``Period_End, Days``)."""
    merged = F.hll_union_agg("sketch").alias("sketch")
    stretch = cut_lineage(spark.read.schema(SUMMARY).parquet(folder).groupBy("day").agg(merged))
    periods = cut_lineage((usual_periods(stretch) if periods is None else periods).select("Period_End", "Days").distinct())
    longest = periods.agg(F.max("Days")).first()[0] or 0
    answers, length = spark.createDataFrame([], "Period_End date, Days int, sketch binary"), 1
    while length <= longest:
        # the stretch that ends with the period, and the one that begins with it
        asked = periods.where((F.col("Days") >= length) & (F.col("Days") < 2 * length))
        ends = F.array_distinct(F.array("Period_End", F.date_sub("Period_End", F.col("Days") - length)))
        answers = answers.unionByName(asked.withColumn("day", F.explode(ends)).join(stretch, "day").select("Period_End", "Days", "sketch"))
        stretch = stretch.select(F.explode(F.array("day", F.date_add("day", length))).alias("day"), "sketch").groupBy("day").agg(merged)
        length *= 2
        if length <= longest:
            stretch = cut_lineage(stretch)
    found = answers.groupBy("Period_End", "Days").agg(F.hll_sketch_estimate(F.hll_union_agg("sketch")).alias("n"))
    return periods.join(found, ["Period_End", "Days"], "left").select("Period_End", F.col("Days").cast("int").alias("Days"), F.coalesce("n", F.lit(0)).cast("long").alias("Approx_Customers"))
