"""Grouped summaries over the gold tables.

Grouping treats null as a group of its own; ``count(x)`` counts non-null
values (rows, never distinct values); sums skip nulls.  Every aggregate here is
algebraic, so Spark computes it partially on the map side before the shuffle
and a very hot key (one customer with a tenth of the fraud feed) costs one
small partial row per map task, not a skewed reduce task.

The four "busiest first" reports are globally sorted by their measure, ties by
the group key ascending with null first, which makes their order total.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from vaultline.operators.enrich import ENRICHED_SQL, enriched_sql
from vaultline.operators.silver import silver_sql

# Raw columns, beside the key, that a summary reads.
KYC_STATUS_COLUMNS = ("customer_id", "verification_status")
KYC_DOCUMENT_COLUMNS = ("document_type",)
KYC_RISK_COLUMNS = ("customer_id", "verification_status", "address_match", "name_match", "expiry_date")
LOGIN_CUSTOMER_COLUMNS = ("customer_id", "session_id", "login_time", "logout_time", "status")
LOGIN_HOUR_COLUMNS = ("session_id", "login_time")
CARD_COLUMNS = ("customer_id", "credit_limit", "available_limit", "outstanding_balance", "minimum_due", "reward_points", "interest_rate", "card_status")
LOGIN_DEVICE_COLUMNS = ("customer_id", "device_type")
LOGIN_CITY_COLUMNS = ("session_id", "city")

DAILY_KEYS = ["Customer_Id", "Transaction_Date", "City", "State", "Device_Type"]


def _sum_when(cond, value) -> F.Column:
    return F.sum(F.when(cond, value).otherwise(0))


def daily_transactions(txn: DataFrame) -> DataFrame:
    """Per customer, day, city, state and device: counts, amounts, ATM
    withdrawals, POS purchases and alert totals (the gold atm_pos table)."""
    t = F.col("Transaction_Type")
    return txn.groupBy(*DAILY_KEYS).agg(
        F.count("Transaction_Id").alias("Daily_Transaction_Count"),
        F.sum("Amount").alias("Daily_Transaction_Amount"),
        F.avg("Amount").alias("Average_Transaction_Amount"),
        _sum_when(t == "ATM Withdrawal", F.col("Amount")).alias("Total_ATM_Withdrawals"),
        _sum_when(t == "POS Purchase", F.col("Amount")).alias("Total_POS_Purchases"),
        F.sum("High_Value_Flag").alias("High_Value_Transactions"),
        F.sum("Failed_Transaction_Flag").alias("Failed_Transactions"),
        F.sum("Low_Balance_Alert").alias("Low_Balance_Alerts"),
    )


def exact_mean_pct(c: str) -> F.Column:
    """Mean of a two-decimal percentage, summed exactly in hundredths."""
    hundredths = F.round(F.col(c) * 100).cast("long")
    return F.try_divide(F.sum(hundredths), F.count(c)) / 100


def card_portfolio(cards: DataFrame) -> DataFrame:
    """Per customer: limits, balances, rewards, dues, mean utilisation, active,
    high-utilisation and over-limit cards, top rate (the gold credit_card table)."""
    return cards.groupBy("Customer_Id").agg(
        F.sum("Credit_Limit").alias("Total_Credit_Limit"),
        F.sum("Outstanding_Balance").alias("Total_Outstanding_Balance"),
        F.sum("Available_Limit").alias("Total_Available_Limit"),
        F.round(exact_mean_pct("Credit_Utilization_Pct"), 2).alias("Avg_Credit_Utilization_Pct"),
        F.sum("Reward_Points").alias("Total_Reward_Points"),
        F.sum("Minimum_Due").alias("Total_Minimum_Due"),
        F.count_if(F.col("Card_Status") == "Active").alias("Active_Cards"),
        F.sum("High_Utilization_Flag").alias("High_Utilization_Cards"),
        F.sum("Over_Limit_Flag").alias("Over_Limit_Cards"),
        F.max("Interest_Rate").alias("Max_Interest_Rate"),
        F.count("Card_Number").alias("Total_Cards"),
    )


def loans_by_type(loans: DataFrame) -> DataFrame:
    """The loan book by loan type: loans, amount lent, outstanding, mean rate."""
    return loans.groupBy("Loan_Type").agg(
        F.count("Loan_Id").alias("Total_Loans"),
        F.sum("Loan_Amount").alias("Total_Loan_Amount"),
        F.sum("Outstanding_Amount").alias("Total_Outstanding_Amount"),
        F.avg("Loan_Interest_Rate").alias("Avg_Interest_Rate"),
    )


def loans_by_customer(loans: DataFrame) -> DataFrame:
    """Per customer: loans, amount lent, outstanding, mean approval score."""
    return loans.groupBy("Customer_Id").agg(
        F.count("Loan_Id").alias("Number_Of_Loans"),
        F.sum("Loan_Amount").alias("Total_Loan_Amount"),
        F.sum("Outstanding_Amount").alias("Total_Outstanding"),
        F.avg("Credit_Score_At_Approval").alias("Avg_Credit_Score"),
    )


def kyc_by_status(kyc: DataFrame) -> DataFrame:
    """Rows with a customer per verification status (not distinct customers)."""
    return kyc.groupBy("Verification_Status").agg(F.count("Customer_Id").alias("Customer_Count"))


def kyc_by_document(kyc: DataFrame) -> DataFrame:
    """Identity documents per document type."""
    return kyc.groupBy("Document_Type").agg(F.count("KYC_Id").alias("Total_Documents"))


def kyc_by_risk(kyc: DataFrame) -> DataFrame:
    """Rows with a customer per KYC risk category (not distinct customers)."""
    return kyc.groupBy("KYC_Risk_Category").agg(F.count("Customer_Id").alias("Customer_Count"))


def logins_by_customer(sessions: DataFrame) -> DataFrame:
    """Sessions, successful and failed logins and mean session minutes per customer.

    The mean is taken over whole seconds and divided once, so it does not
    depend on the order in which partial sums meet."""
    secs = F.unix_timestamp("Logout_Time") - F.unix_timestamp("Login_Time")
    return sessions.groupBy("Customer_Id").agg(
        F.count("Session_Id").alias("Total_Sessions"),
        F.sum("Login_Success_Flag").alias("Successful_Logins"),
        F.sum("Failed_Login_Flag").alias("Failed_logins"),
        (F.try_divide(F.sum(secs), F.count(secs)) / 60).alias("Avg_Session_Duration"),
    )


def logins_by_device(sessions: DataFrame) -> DataFrame:
    """Session rows with a customer per device type, busiest first."""
    return (
        sessions.groupBy("Device_Type").agg(F.count("Customer_Id").alias("Total_Users"))
        .orderBy(F.desc("Total_Users"), F.asc_nulls_first("Device_Type"))
    )


def logins_by_city(sessions: DataFrame) -> DataFrame:
    """Sessions per city, city text as received."""
    return sessions.groupBy("City").agg(F.count("Session_Id").alias("Total_Logins"))


def peak_login_hours(sessions: DataFrame) -> DataFrame:
    """Sessions per login hour of day (UTC), busiest first."""
    return (
        sessions.groupBy("Login_Hour").agg(F.count("Session_Id").alias("Login_Count"))
        .orderBy(F.desc("Login_Count"), F.asc_nulls_first("Login_Hour"))
    )


def fraud_by_customer(fraud: DataFrame) -> DataFrame:
    """Per customer: fraud events, amount, mean score and high-risk events."""
    return fraud.groupBy("Customer_Id").agg(
        F.count("Event_Id").alias("Total_Fraud_Events"),
        F.sum("Amount").alias("Total_Fraud_Amount"),
        F.avg("Fraud_Score").alias("Avg_Fraud_Score"),
        F.count_if(F.col("High_Risk_Fraud_Flag") == "Yes").alias("High_Risk_Events"),
    )


def fraud_by_device(fraud: DataFrame) -> DataFrame:
    """Fraud events and amounts per device, most events first."""
    return (
        fraud.groupBy("Device_Id").agg(
            F.count("Event_Id").alias("Fraud_Count"),
            F.sum("Amount").alias("Total_Fraud_Amount"),
        )
        .orderBy(F.desc("Fraud_Count"), F.asc_nulls_first("Device_Id"))
    )


def fraud_by_ip(fraud: DataFrame) -> DataFrame:
    """Fraud attempts and mean score per IP address, most attempts first."""
    return (
        fraud.groupBy("IP").agg(
            F.count("Event_Id").alias("Fraud_Attempts"),
            F.avg("Fraud_Score").alias("Average_Fraud_Score"),
        )
        .orderBy(F.desc("Fraud_Attempts"), F.asc_nulls_first("IP"))
    )


def fraud_by_day(fraud: DataFrame) -> DataFrame:
    """Per calendar day of the event: events, amount and mean score."""
    return fraud.groupBy("Date").agg(
        F.count("Event_Id").alias("Fraud_Events"),
        F.sum("Amount").alias("Fraud_Amount"),
        F.avg("Fraud_Score").alias("Avg_Fraud_Score"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the same results over the raw tables.

_E = ENRICHED_SQL

DAILY_TRANSACTIONS_SQL = f"""
SELECT Customer_Id, Transaction_Date, City, State, Device_Type,
  count(Transaction_Id) AS Daily_Transaction_Count,
  sum(Amount)::bigint AS Daily_Transaction_Amount,
  avg(Amount)::double AS Average_Transaction_Amount,
  sum(CASE WHEN Transaction_Type = 'ATM Withdrawal' THEN Amount ELSE 0 END)::bigint AS Total_ATM_Withdrawals,
  sum(CASE WHEN Transaction_Type = 'POS Purchase' THEN Amount ELSE 0 END)::bigint AS Total_POS_Purchases,
  sum(High_Value_Flag)::bigint AS High_Value_Transactions,
  sum(Failed_Transaction_Flag)::bigint AS Failed_Transactions,
  sum(Low_Balance_Alert)::bigint AS Low_Balance_Alerts
FROM ({_E['atm_pos']}) GROUP BY ALL
"""

CARD_PORTFOLIO_SQL = f"""
SELECT Customer_Id,
  sum(Credit_Limit)::bigint AS Total_Credit_Limit,
  sum(Outstanding_Balance)::bigint AS Total_Outstanding_Balance,
  sum(Available_Limit)::bigint AS Total_Available_Limit,
  round((sum(round(Credit_Utilization_Pct * 100)::bigint) / count(Credit_Utilization_Pct) / 100)::varchar::decimal(38,18), 2)::double
    AS Avg_Credit_Utilization_Pct,
  sum(Reward_Points)::bigint AS Total_Reward_Points,
  sum(Minimum_Due)::bigint AS Total_Minimum_Due,
  count(*) FILTER (WHERE Card_Status = 'Active') AS Active_Cards,
  sum(High_Utilization_Flag)::bigint AS High_Utilization_Cards,
  sum(Over_Limit_Flag)::bigint AS Over_Limit_Cards,
  max(Interest_Rate) AS Max_Interest_Rate,
  count(Card_Number) AS Total_Cards
FROM ({enriched_sql('credit_card', CARD_COLUMNS)}) GROUP BY Customer_Id
"""

LOANS_BY_TYPE_SQL = f"""
SELECT Loan_Type, count(Loan_Id) AS Total_Loans, sum(Loan_Amount)::bigint AS Total_Loan_Amount,
  sum(Outstanding_Amount)::bigint AS Total_Outstanding_Amount, avg(Loan_Interest_Rate) AS Avg_Interest_Rate
FROM ({_E['loans']}) GROUP BY Loan_Type
"""

LOANS_BY_CUSTOMER_SQL = f"""
SELECT Customer_Id, count(Loan_Id) AS Number_Of_Loans, sum(Loan_Amount)::bigint AS Total_Loan_Amount,
  sum(Outstanding_Amount)::bigint AS Total_Outstanding, avg(Credit_Score_At_Approval) AS Avg_Credit_Score
FROM ({_E['loans']}) GROUP BY Customer_Id
"""

KYC_BY_STATUS_SQL = f"SELECT Verification_Status, count(Customer_Id) AS Customer_Count FROM ({silver_sql('kyc', KYC_STATUS_COLUMNS)}) GROUP BY 1"
KYC_BY_DOCUMENT_SQL = f"SELECT Document_Type, count(KYC_Id) AS Total_Documents FROM ({silver_sql('kyc', KYC_DOCUMENT_COLUMNS)}) GROUP BY 1"
KYC_BY_RISK_SQL = f"SELECT KYC_Risk_Category, count(Customer_Id) AS Customer_Count FROM ({enriched_sql('kyc', KYC_RISK_COLUMNS, ['KYC_Risk_Category'])}) GROUP BY 1"

LOGINS_BY_CUSTOMER_SQL = f"""
SELECT Customer_Id, count(Session_Id) AS Total_Sessions, sum(Login_Success_Flag)::bigint AS Successful_Logins,
  sum(Failed_Login_Flag)::bigint AS Failed_logins,
  sum(date_diff('second', Login_Time, Logout_Time)) / count(date_diff('second', Login_Time, Logout_Time)) / 60
    AS Avg_Session_Duration
FROM ({enriched_sql('digital_logs', LOGIN_CUSTOMER_COLUMNS, ['Login_Success_Flag', 'Failed_Login_Flag'])}) GROUP BY Customer_Id
"""

LOGINS_BY_DEVICE_SQL = f"""
SELECT Device_Type, count(Customer_Id) AS Total_Users FROM ({silver_sql('digital_logs', LOGIN_DEVICE_COLUMNS)})
GROUP BY 1 ORDER BY Total_Users DESC, Device_Type ASC NULLS FIRST
"""

LOGINS_BY_CITY_SQL = f"SELECT City, count(Session_Id) AS Total_Logins FROM ({silver_sql('digital_logs', LOGIN_CITY_COLUMNS)}) GROUP BY 1"

PEAK_LOGIN_HOURS_SQL = f"""
SELECT Login_Hour, count(Session_Id) AS Login_Count FROM ({enriched_sql('digital_logs', LOGIN_HOUR_COLUMNS, ['Login_Hour'])})
GROUP BY 1 ORDER BY Login_Count DESC, Login_Hour ASC NULLS FIRST
"""

FRAUD_BY_CUSTOMER_SQL = f"""
SELECT Customer_Id, count(Event_Id) AS Total_Fraud_Events, sum(Amount)::bigint AS Total_Fraud_Amount,
  avg(Fraud_Score) AS Avg_Fraud_Score, count(*) FILTER (WHERE High_Risk_Fraud_Flag = 'Yes') AS High_Risk_Events
FROM ({_E['fraud_events']}) GROUP BY Customer_Id
"""

FRAUD_BY_DEVICE_SQL = f"""
SELECT Device_Id, count(Event_Id) AS Fraud_Count, sum(Amount)::bigint AS Total_Fraud_Amount
FROM ({_E['fraud_events']}) GROUP BY 1 ORDER BY Fraud_Count DESC, Device_Id ASC NULLS FIRST
"""

FRAUD_BY_IP_SQL = f"""
SELECT IP, count(Event_Id) AS Fraud_Attempts, avg(Fraud_Score) AS Average_Fraud_Score
FROM ({_E['fraud_events']}) GROUP BY 1 ORDER BY Fraud_Attempts DESC, IP ASC NULLS FIRST
"""

FRAUD_BY_DAY_SQL = f"""
SELECT Date, count(Event_Id) AS Fraud_Events, sum(Amount)::bigint AS Fraud_Amount, avg(Fraud_Score) AS Avg_Fraud_Score
FROM ({_E['fraud_events']}) GROUP BY Date
"""
