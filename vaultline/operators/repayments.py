"""Instalments expected from running loans, month by month."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.operators.silver import SILVER_SQL

# Raw columns of loans that the calendar reads.
SCHEDULE_COLUMNS = (
    "loan_status", "next_due_date", "disbursement_date", "loan_tenure_months", "emi_amount", "payment_frequency")


def loan_repayment_calendar(loans: DataFrame) -> DataFrame:
    """Number and sum of the instalments falling due in each calendar month.

    Instalments repeat from the next due date on, monthly or quarterly, up to
    the loan's maturity.  Loans with the same first month, frequency and number
    of instalments are added up before their schedule is written out, so the
    work after the scan depends on the length of schedules, not on the number
    of loans.
    """
    first, months = F.col("Next_Due_Date"), F.when(F.col("Payment_Frequency") == "Quarterly", 3).otherwise(1)
    matures = F.add_months("Disbursement_Date", F.col("Loan_Tenure_Months"))
    apart = (F.year("matures") - F.year(first)) * 12 + F.month("matures") - F.month(first)
    # the month of maturity counts only if the instalment's day comes first
    whole = apart - F.when(F.add_months(first, apart) > F.col("matures"), 1).otherwise(0)
    running = loans.where((F.col("Loan_Status") == "Active") & F.col("EMI_Amount").isNotNull()).withColumn("matures", matures)
    schedules = (
        running.where(first <= F.col("matures"))
        .groupBy(F.trunc(first, "month").alias("start"), months.alias("step"), F.floor(whole / months).cast("int").alias("last"))
        .agg(F.count("*").alias("loans"), F.sum("EMI_Amount").alias("amount"))
    )
    due = schedules.select("step", "loans", "amount", "start", F.explode(F.sequence(F.lit(0), F.col("last"))).alias("i"))
    return due.groupBy(F.add_months("start", F.col("i") * F.col("step")).alias("Due_Month")).agg(
        F.sum("loans").alias("Instalments"), F.sum("amount").alias("Expected_Amount"))


# DuckDB statement of the same result, loan by loan.
LOAN_REPAYMENT_CALENDAR_SQL = f"""
WITH active AS (
  SELECT Next_Due_Date AS first, EMI_Amount AS emi, CASE WHEN Payment_Frequency = 'Quarterly' THEN 3 ELSE 1 END AS step,
    (Disbursement_Date + to_months(Loan_Tenure_Months))::date AS matures
  FROM ({SILVER_SQL["loans"]}) WHERE Loan_Status = 'Active' AND EMI_Amount IS NOT NULL),
due AS (SELECT (first + to_months(i::int * step))::date AS day, matures, emi FROM active, range(0, 1200) r(i))
SELECT date_trunc('month', day)::date AS Due_Month, count(*) AS Instalments, sum(emi) AS Expected_Amount
FROM due WHERE day <= matures GROUP BY 1
"""
