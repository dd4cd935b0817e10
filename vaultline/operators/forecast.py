"""Forecast of each city's daily ATM withdrawals.

A city's forecast is its recent level times the usual effect of the weekday and
of the day of the month.  The level is a mean in which older days weigh less,
so it follows the trend.  Weekday effects are learned for each city and drawn
towards those of all cities, the more so the fewer days tell about them; effects
of the day of the month are common to all cities.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.session import cut_lineage

#: Days that are learned from, and after how many a day weighs half.
HISTORY_DAYS, HALF_LIFE = 364, 90
#: Days' worth of belief in the common effects.
WEEKDAY_BELIEF, MONTH_DAY_BELIEF = 30, 200


def city_days(daily: DataFrame, start: dt.date, end: dt.date) -> DataFrame:
    """``City, day, amount`` for every city and day from its first one, or ``start``, to ``end``; days without rows are 0."""
    totals = daily.groupBy("City", F.col("Transaction_Date").alias("day")).agg(F.sum("Total_ATM_Withdrawals").alias("amount"))
    first = F.greatest(F.col("first"), F.lit(start))
    cities = daily.groupBy("City").agg(F.min("Transaction_Date").alias("first"))
    days = cities.select("City", F.explode(F.sequence(first, F.lit(end))).alias("day"))
    return days.join(totals, ["City", "day"], "left").select("City", "day", F.coalesce("amount", F.lit(0)).alias("amount"))


def atm_cash_forecast(daily: DataFrame, month: dt.date) -> DataFrame:
    """Forecast and actual withdrawals for each day of ``month`` (its first day),
    for every city with a transaction before it.

    ``daily`` is the daily transaction summary; only rows dated before the month
    are learned from.  A city without withdrawals in the last year gets 0.
    """
    last = (month + dt.timedelta(days=31)).replace(day=1) - dt.timedelta(days=1)
    rows = daily.where("City is not null").select("City", "Transaction_Date", "Total_ATM_Withdrawals")
    known = rows.where(F.col("Transaction_Date") < F.lit(month))
    weight = F.pow(F.lit(0.5), F.datediff(F.lit(month), "day") / F.lit(float(HALF_LIFE)))
    past = city_days(known, month - dt.timedelta(days=HISTORY_DAYS), month - dt.timedelta(days=1))
    level = F.sum(weight * F.col("amount")).over(Window.partitionBy("City")) / F.sum(weight).over(Window.partitionBy("City"))
    past = cut_lineage(past.select("City", "amount", F.dayofweek("day").alias("weekday"), F.dayofmonth("day").alias("month_day"), level.alias("level")))

    by_weekday = past.groupBy("weekday").agg(F.coalesce(F.try_divide(F.sum("amount"), F.sum("level")), F.lit(1.0)).alias("usual"))
    by_month_day = past.groupBy("month_day").agg(
        F.sum("amount").alias("amount"), F.sum("level").alias("level"), (F.sum("level") / F.count("*") * MONTH_DAY_BELIEF).alias("belief"),
    ).select("month_day", F.coalesce(F.try_divide(F.col("amount") + F.col("belief"), F.col("level") + F.col("belief")), F.lit(1.0)).alias("on_month_day"))
    own = past.groupBy("City", "weekday").agg(F.sum("amount").alias("amount"), F.count("*").alias("days"))
    cities = known.select("City").distinct().join(past.groupBy("City").agg(F.first("level").alias("level")), "City", "left")

    days = cities.select("City", "level", F.explode(F.sequence(F.lit(month), F.lit(last))).alias("day"))
    days = days.withColumns({"weekday": F.dayofweek("day"), "month_day": F.dayofmonth("day")})
    expected = (F.coalesce("amount", F.lit(0)) + WEEKDAY_BELIEF * F.col("level") * F.col("usual")) / (F.coalesce("days", F.lit(0)) + WEEKDAY_BELIEF)
    actual = rows.where(F.col("Transaction_Date").between(F.lit(month), F.lit(last))).groupBy("City", F.col("Transaction_Date").alias("day")).agg(
        F.sum("Total_ATM_Withdrawals").cast("long").alias("actual"))
    return (
        days.join(by_weekday, "weekday", "left").join(by_month_day, "month_day", "left").join(own, ["City", "weekday"], "left").join(actual, ["City", "day"], "left")
        .select("City", F.col("day").alias("Forecast_Date"),
                F.greatest(F.coalesce(expected * F.coalesce("on_month_day", F.lit(1.0)), F.lit(0.0)), F.lit(0.0)).alias("Forecast_Amount"),
                F.coalesce("actual", F.lit(0)).cast("long").alias("Actual_Amount"))
    )
