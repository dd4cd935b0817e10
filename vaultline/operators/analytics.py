"""Customer analytics over the silver and gold tables.

The operators here avoid the two things that break at scale: per-customer
windows over raw rows (one busy customer would land whole in one task) and
joins that emit every pair within a customer.  Instead they pre-aggregate to a
bounded grain (customer x day, customer x hour), run windows over that small
table, and join the result back on a unique key; where raw rows must be
ordered, the window is partitioned by customer and hour, so a customer's
history is split over many tasks.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions import duck_sql as q
from vaultline.functions.rules import DEFAULT_SNAPSHOT_DATE
from vaultline.functions.time import utc_date
from vaultline.operators.enrich import ENRICHED_SQL
from vaultline.operators.silver import LOGIN_COLUMNS, SILVER_SQL, silver_sql
from vaultline.operators.summaries import FRAUD_BY_CUSTOMER_SQL

KEY = "Customer_Id"
# Raw columns of accounts that ``dormant_accounts`` reads.
ACCOUNT_COLUMNS = ("customer_id", "account_type", "account_status")


# --- one row per customer ---------------------------------------------------

def customer_360_summary(customers: DataFrame, accounts: DataFrame, cards: DataFrame, loans: DataFrame,
                         kyc: DataFrame, sessions: DataFrame, fraud: DataFrame) -> DataFrame:
    """One row per gold customer with counts of related records.

    Each child table is first aggregated to one row per Customer_Id (partial
    aggregation on the map side), so the joins are one-to-one and nothing
    multiplies; all aggregates share the Customer_Id partitioning.
    """
    def per_customer(df: DataFrame, *aggs) -> DataFrame:
        return df.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(*aggs)

    parts = [
        per_customer(accounts, F.count(F.lit(1)).alias("Accounts"),
                     F.count_if(F.col("Customer_Segment") == "Premium").alias("Premium_Accounts")),
        per_customer(cards, F.count(F.lit(1)).alias("Cards"),
                     F.max("Credit_Utilization_Pct").alias("Max_Credit_Utilization_Pct")),
        per_customer(loans, F.count(F.lit(1)).alias("Loans"),
                     F.count_if(F.col("Overdue_Flag") == "Yes").alias("Overdue_Loans"),
                     F.count_if(F.col("Loan_Status") == "Defaulted").alias("Defaulted_Loans")),
        per_customer(kyc, F.count_if(F.col("KYC_Risk_Category") == "High Risk").alias("High_Risk_KYC")),
        per_customer(sessions, F.count(F.lit(1)).alias("Sessions"),
                     F.sum("Failed_Login_Flag").cast("long").alias("Failed_Logins")),
        per_customer(fraud, F.count(F.lit(1)).alias("Fraud_Events"),
                     F.count_if(F.col("High_Risk_Fraud_Flag") == "Yes").alias("High_Risk_Fraud_Events")),
    ]
    out = customers.select(KEY)
    for p in parts:
        out = out.join(p, KEY, "left")
    counts = ["Accounts", "Premium_Accounts", "Cards", "Loans", "Overdue_Loans", "Defaulted_Loans",
              "High_Risk_KYC", "Sessions", "Failed_Logins", "Fraud_Events", "High_Risk_Fraud_Events"]
    out = out.fillna(0, subset=counts)
    return out.select(
        KEY, "Accounts", "Premium_Accounts", "Cards", "Max_Credit_Utilization_Pct", "Loans", "Overdue_Loans",
        "Defaulted_Loans", "High_Risk_KYC", "Sessions", "Failed_Logins", "Fraud_Events", "High_Risk_Fraud_Events",
    )


# --- links and filters --------------------------------------------------------

def fraud_transaction_match(fraud: DataFrame, transactions: DataFrame) -> DataFrame:
    """Each silver fraud event joined to the silver transaction it names, with
    whether customer, amount and date agree.  Events naming no transaction are
    left out."""
    f = fraud.select(
        "Event_Id", "Transaction_Id", F.col(KEY).alias("Event_Customer_Id"),
        F.col("Amount").cast("long").alias("Event_Amount"), F.col("Date").alias("Event_Date"),
    )
    t = transactions.select(
        "Transaction_Id", F.col(KEY).alias("Txn_Customer_Id"),
        F.col("Amount").cast("long").alias("Txn_Amount"), F.col("Transaction_Date").alias("Txn_Date"),
    )
    j = f.join(t, "Transaction_Id", "inner")
    return j.select(
        "Event_Id", "Transaction_Id", "Event_Customer_Id", "Txn_Customer_Id",
        (F.col("Event_Customer_Id") == F.col("Txn_Customer_Id")).alias("Same_Customer"),
        "Event_Amount", "Txn_Amount",
        (F.col("Event_Amount") - F.col("Txn_Amount")).alias("Amount_Difference"),
        "Event_Date", "Txn_Date",
    )


def kyc_expiring_soon(kyc: DataFrame, customers: DataFrame) -> DataFrame:
    """Documents expiring within the renewal window, with name and masked phone."""
    due = kyc.where(F.col("KYC_Validity_Status") == "Expiring Soon").select(
        "KYC_Id", KEY, "Document_Type", "Expiry_Date", "Days_To_Expiry"
    )
    contact = customers.where(F.col(KEY).isNotNull()).select(KEY, "Customer_Name", "Phone_Number")
    return due.join(contact, KEY, "left").select(
        "KYC_Id", KEY, "Document_Type", "Expiry_Date", "Days_To_Expiry", "Customer_Name", "Phone_Number"
    )


def overdue_loans_by_city(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Overdue loans and their outstanding amounts by the borrower's city."""
    overdue = loans.where(F.col("Overdue_Flag") == "Yes").select(KEY, "Loan_Id", "Outstanding_Amount")
    city = customers.where(F.col(KEY).isNotNull()).select(KEY, "City")
    return overdue.join(city, KEY, "left").groupBy("City").agg(
        F.count("Loan_Id").alias("Overdue_Loans"),
        F.sum("Outstanding_Amount").cast("long").alias("Overdue_Outstanding"),
    )


def monthly_transaction_pivot(txn: DataFrame) -> DataFrame:
    """Monthly totals with one column per transaction kind."""
    t, a = F.col("Transaction_Type"), F.col("Amount")
    other = t.isNull() | ~t.isin("ATM Withdrawal", "POS Purchase")
    return txn.groupBy("Year", "Month").agg(
        F.count(F.lit(1)).alias("Transactions"),
        F.coalesce(F.sum(F.when(t == "ATM Withdrawal", a)), F.lit(0)).cast("long").alias("ATM_Withdrawal_Amount"),
        F.coalesce(F.sum(F.when(t == "POS Purchase", a)), F.lit(0)).cast("long").alias("POS_Purchase_Amount"),
        F.coalesce(F.sum(F.when(other, a)), F.lit(0)).cast("long").alias("Other_Amount"),
    )


def loan_portfolio_rollup(loans: DataFrame) -> DataFrame:
    """Loans by type and status, with per-type subtotals and a grand total."""
    return loans.rollup("Loan_Type", "Loan_Status").agg(
        (F.grouping("Loan_Type") + F.grouping("Loan_Status")).cast("int").alias("Grouping_Level"),
        F.count("Loan_Id").alias("Loans"),
        F.sum("Loan_Amount").cast("long").alias("Loan_Amount"),
        F.sum("Outstanding_Amount").cast("long").alias("Outstanding_Amount"),
    )


def top_fraud_customers(by_customer: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` customers with the largest total fraud amount.

    ``orderBy().limit()`` plans as a distributed top-k: each partition keeps
    its own best ``k`` rows and only those meet; ranks are numbered on the
    ``k`` survivors."""
    top = (
        by_customer.where(F.col(KEY).isNotNull() & F.col("Total_Fraud_Amount").isNotNull())
        .orderBy(F.desc("Total_Fraud_Amount"), F.asc(KEY)).limit(k)
    )
    w = Window.orderBy(F.desc("Total_Fraud_Amount"), F.asc(KEY))
    return top.select(
        F.row_number().over(w).alias("Rank"), KEY, "Total_Fraud_Amount", "Total_Fraud_Events", "Avg_Fraud_Score"
    )


# --- time-ordered operators -------------------------------------------------------

def transaction_velocity(txn: DataFrame, days: int = 7) -> DataFrame:
    """Per transaction: the customer's transaction count and amount over the
    ``days`` days ending on its date, same-day rows included.

    Rows are first summed per (customer, day); the range window runs over that
    table, whose rows per customer are bounded by the number of active days,
    and the result joins back on (customer, day)."""
    base = txn.where(F.col(KEY).isNotNull() & F.col("Transaction_Date").isNotNull())
    daily = base.groupBy(KEY, "Transaction_Date").agg(
        F.count(F.lit(1)).alias("n"), F.sum("Amount").cast("long").alias("amt")
    )
    w = (
        Window.partitionBy(KEY)
        .orderBy(F.unix_date(F.col("Transaction_Date")))
        .rangeBetween(-(days - 1), 0)
    )
    rolled = daily.select(
        KEY, "Transaction_Date",
        F.sum("n").over(w).alias("Txn_Count_7d"),
        F.sum("amt").over(w).alias("Amount_7d"),
    )
    return base.select("Transaction_Id", KEY, "Transaction_Date").join(
        rolled, [KEY, "Transaction_Date"], "inner"
    ).select("Transaction_Id", KEY, "Transaction_Date", "Txn_Count_7d", "Amount_7d")


def transaction_amount_anomalies(txn: DataFrame, days: int = 90, min_history: int = 5, factor: float = 3) -> DataFrame:
    """Transactions above ``factor`` times the customer's mean amount over the
    ``days`` days before, given at least ``min_history`` earlier ones.

    ``txn`` may hold several tables, told apart by ``Source_Table``.  Only
    amounts above 0 count.  As in ``transaction_velocity``, the window runs
    over daily sums."""
    base = txn.where(F.col(KEY).isNotNull() & F.col("Transaction_Date").isNotNull() & (F.col("Amount") > 0))
    daily = base.groupBy(KEY, "Transaction_Date").agg(F.count(F.lit(1)).alias("n"), F.sum("Amount").cast("long").alias("amt"))
    w = Window.partitionBy(KEY).orderBy(F.unix_date(F.col("Transaction_Date"))).rangeBetween(-days, -1)
    history = daily.select(KEY, "Transaction_Date", F.sum("n").over(w).alias("Prior_Transactions"), F.sum("amt").over(w).alias("_total"))
    known = history.where(F.col("Prior_Transactions") >= min_history)
    return base.join(known, [KEY, "Transaction_Date"]).where(
        F.col("Amount") * F.col("Prior_Transactions") > F.col("_total") * factor
    ).select("Source_Table", "Transaction_Id", KEY, "Transaction_Date", "Amount", "Prior_Transactions",
             (F.col("_total") / F.col("Prior_Transactions")).alias("Prior_Average_Amount"))


def login_failure_streaks(sessions: DataFrame, min_length: int = 3, bucket_seconds: int = 3600) -> DataFrame:
    """Maximal runs of consecutive 'Failed' logins per customer, ``min_length`` or longer.

    A failed row's run is identified by how many non-failed rows precede it in
    the customer's order (Login_Time, then Log_Id with null first).  That count
    is the non-failed rows of earlier time buckets (a window over per-bucket
    counts, one row per customer and bucket) plus a running count within the
    row's own bucket (a window partitioned by customer and bucket), so no
    customer's whole history is ever ordered inside one task.
    """
    s = sessions.where(F.col(KEY).isNotNull() & F.col("Login_Time").isNotNull()).select(
        KEY, "Login_Time", "Log_Id",
        F.coalesce(F.col("Status") == "Failed", F.lit(False)).alias("failed"),
    ).withColumn("bucket", F.unix_timestamp("Login_Time") - F.pmod(F.unix_timestamp("Login_Time"), F.lit(bucket_seconds)))
    ok = F.when(~F.col("failed"), 1).otherwise(0)
    per_bucket = s.groupBy(KEY, "bucket").agg(F.sum(ok).alias("ok_rows"))
    before = per_bucket.select(
        KEY, "bucket",
        F.coalesce(
            F.sum("ok_rows").over(
                Window.partitionBy(KEY).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
            ),
            F.lit(0),
        ).alias("ok_before_bucket"),
    )
    within = Window.partitionBy(KEY, "bucket").orderBy(
        F.col("Login_Time"), F.col("Log_Id").asc_nulls_first()
    ).rowsBetween(Window.unboundedPreceding, Window.currentRow)
    rows = s.withColumn("ok_in_bucket", F.sum(ok).over(within)).where(F.col("failed"))
    runs = rows.join(before, [KEY, "bucket"], "inner").withColumn(
        "run", F.col("ok_before_bucket") + F.col("ok_in_bucket")
    )
    return (
        runs.groupBy(KEY, "run")
        .agg(
            F.min("Login_Time").alias("Streak_Start"),
            F.max("Login_Time").alias("Streak_End"),
            F.count(F.lit(1)).alias("Failed_Attempts"),
        )
        .where(F.col("Failed_Attempts") >= min_length)
        .select(KEY, "Streak_Start", "Streak_End", "Failed_Attempts")
    )


def prior_session(events: DataFrame, sessions: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """As-of join: for each event, the same customer's latest login at or before it.

    ``events`` has Event_Id, Customer_Id, Event_Time; ``sessions`` has
    Customer_Id, Login_Time, Log_Id.  Ties on Login_Time go to the greater
    Log_Id.  Candidates come from two places: the event's own time bucket (a
    running max over events and logins of one customer and bucket, logins
    ordered first at equal times) and earlier buckets (the last login of each
    bucket, carried forward by a window over one row per customer and bucket).
    """
    ev = events.where(F.col(KEY).isNotNull() & F.col("Event_Time").isNotNull()).select(
        "Event_Id", KEY, F.col("Event_Time").alias("t"), F.lit(1).alias("kind"),
        F.lit(None).cast("struct<Login_Time:timestamp,Log_Id:string>").alias("login"),
    )
    lg = sessions.where(F.col(KEY).isNotNull() & F.col("Login_Time").isNotNull()).select(
        F.lit(None).cast("string").alias("Event_Id"), KEY, F.col("Login_Time").alias("t"), F.lit(0).alias("kind"),
        F.struct("Login_Time", "Log_Id").alias("login"),
    )

    def bucket(c):
        return F.unix_timestamp(c) - F.pmod(F.unix_timestamp(c), F.lit(bucket_seconds))

    both = ev.unionByName(lg).withColumn("bucket", bucket(F.col("t")))
    running = Window.partitionBy(KEY, "bucket").orderBy("t", "kind").rowsBetween(
        Window.unboundedPreceding, Window.currentRow
    )
    same_bucket = both.withColumn("same", F.max("login").over(running)).where(F.col("kind") == 1)

    # one row per customer and bucket seen in either input, with the bucket's
    # last login (null for buckets holding only events), carried forward
    per_bucket = both.groupBy(KEY, "bucket").agg(F.max("login").alias("last"))
    earlier = per_bucket.select(
        KEY, "bucket",
        F.max("last").over(
            Window.partitionBy(KEY).orderBy("bucket").rowsBetween(Window.unboundedPreceding, -1)
        ).alias("prev"),
    )
    j = same_bucket.join(earlier, [KEY, "bucket"], "left").withColumn("hit", F.coalesce("same", "prev"))
    return j.select(
        "Event_Id", KEY, F.col("t").alias("Event_Time"),
        F.col("hit.Log_Id").alias("Log_Id"), F.col("hit.Login_Time").alias("Login_Time"),
        (F.unix_timestamp("t") - F.unix_timestamp("hit.Login_Time")).alias("Seconds_Since_Login"),
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the same results over the raw tables (brute force where
# Spark uses a bucketed plan).

_E, _S = ENRICHED_SQL, SILVER_SQL


def _per_customer(sql: str, aggs: str) -> str:
    return f"(SELECT Customer_Id, {aggs} FROM ({sql}) WHERE Customer_Id IS NOT NULL GROUP BY Customer_Id)"


CUSTOMER_360_SUMMARY_SQL = f"""
SELECT c.Customer_Id,
  coalesce(a.Accounts, 0) AS Accounts, coalesce(a.Premium_Accounts, 0) AS Premium_Accounts,
  coalesce(k.Cards, 0) AS Cards, k.Max_Credit_Utilization_Pct,
  coalesce(l.Loans, 0) AS Loans, coalesce(l.Overdue_Loans, 0) AS Overdue_Loans,
  coalesce(l.Defaulted_Loans, 0) AS Defaulted_Loans, coalesce(y.High_Risk_KYC, 0) AS High_Risk_KYC,
  coalesce(s.Sessions, 0) AS Sessions, coalesce(s.Failed_Logins, 0)::bigint AS Failed_Logins,
  coalesce(f.Fraud_Events, 0) AS Fraud_Events, coalesce(f.High_Risk_Fraud_Events, 0) AS High_Risk_Fraud_Events
FROM ({_E['customers']}) c
LEFT JOIN {_per_customer(_E['accounts'], "count(*) AS Accounts, count(*) FILTER (WHERE Customer_Segment = 'Premium') AS Premium_Accounts")} a USING (Customer_Id)
LEFT JOIN {_per_customer(_E['credit_card'], "count(*) AS Cards, max(Credit_Utilization_Pct) AS Max_Credit_Utilization_Pct")} k USING (Customer_Id)
LEFT JOIN {_per_customer(_E['loans'], "count(*) AS Loans, count(*) FILTER (WHERE Overdue_Flag = 'Yes') AS Overdue_Loans, count(*) FILTER (WHERE Loan_Status = 'Defaulted') AS Defaulted_Loans")} l USING (Customer_Id)
LEFT JOIN {_per_customer(_E['kyc'], "count(*) FILTER (WHERE KYC_Risk_Category = 'High Risk') AS High_Risk_KYC")} y USING (Customer_Id)
LEFT JOIN {_per_customer(_E['digital_logs'], "count(*) AS Sessions, sum(Failed_Login_Flag) AS Failed_Logins")} s USING (Customer_Id)
LEFT JOIN {_per_customer(_E['fraud_events'], "count(*) AS Fraud_Events, count(*) FILTER (WHERE High_Risk_Fraud_Flag = 'Yes') AS High_Risk_Fraud_Events")} f USING (Customer_Id)
"""

FRAUD_TRANSACTION_MATCH_SQL = f"""
SELECT f.Event_Id, f.Transaction_Id, f.Customer_Id AS Event_Customer_Id, t.Customer_Id AS Txn_Customer_Id,
  f.Customer_Id = t.Customer_Id AS Same_Customer, f.Amount::bigint AS Event_Amount, t.Amount::bigint AS Txn_Amount,
  f.Amount::bigint - t.Amount::bigint AS Amount_Difference, f.Date AS Event_Date, t.Transaction_Date AS Txn_Date
FROM ({_S['fraud_events']}) f JOIN ({_S['atm_pos']}) t ON f.Transaction_Id = t.Transaction_Id
"""

KYC_EXPIRING_SOON_SQL = f"""
SELECT k.KYC_Id, k.Customer_Id, k.Document_Type, k.Expiry_Date, k.Days_To_Expiry, c.Customer_Name, c.Phone_Number
FROM ({_E['kyc']}) k LEFT JOIN ({_E['customers']}) c ON k.Customer_Id = c.Customer_Id
WHERE k.KYC_Validity_Status = 'Expiring Soon'
"""

OVERDUE_LOANS_BY_CITY_SQL = f"""
SELECT c.City, count(l.Loan_Id) AS Overdue_Loans, sum(l.Outstanding_Amount)::bigint AS Overdue_Outstanding
FROM ({_E['loans']}) l LEFT JOIN ({silver_sql('customers', ("city",))}) c ON l.Customer_Id = c.Customer_Id
WHERE l.Overdue_Flag = 'Yes' GROUP BY c.City
"""

MONTHLY_TRANSACTION_PIVOT_SQL = f"""
SELECT Year, Month, count(*) AS Transactions,
  coalesce(sum(Amount) FILTER (WHERE Transaction_Type = 'ATM Withdrawal'), 0)::bigint AS ATM_Withdrawal_Amount,
  coalesce(sum(Amount) FILTER (WHERE Transaction_Type = 'POS Purchase'), 0)::bigint AS POS_Purchase_Amount,
  coalesce(sum(Amount) FILTER (WHERE Transaction_Type IS NULL
    OR Transaction_Type NOT IN ('ATM Withdrawal', 'POS Purchase')), 0)::bigint AS Other_Amount
FROM ({_E['atm_pos']}) GROUP BY Year, Month
"""

LOAN_PORTFOLIO_ROLLUP_SQL = f"""
SELECT Loan_Type, Loan_Status, (grouping(Loan_Type) + grouping(Loan_Status))::int AS Grouping_Level,
  count(Loan_Id) AS Loans, sum(Loan_Amount)::bigint AS Loan_Amount, sum(Outstanding_Amount)::bigint AS Outstanding_Amount
FROM ({_E['loans']}) GROUP BY ROLLUP (Loan_Type, Loan_Status)
"""

TOP_FRAUD_CUSTOMERS_SQL = f"""
SELECT (row_number() OVER (ORDER BY Total_Fraud_Amount DESC, Customer_Id ASC))::int AS Rank,
  Customer_Id, Total_Fraud_Amount, Total_Fraud_Events, Avg_Fraud_Score
FROM ({FRAUD_BY_CUSTOMER_SQL}) WHERE Customer_Id IS NOT NULL AND Total_Fraud_Amount IS NOT NULL
ORDER BY Rank LIMIT 10
"""

TRANSACTION_VELOCITY_SQL = f"""
WITH t AS (SELECT * FROM ({_S['atm_pos']}) WHERE Customer_Id IS NOT NULL AND Transaction_Date IS NOT NULL)
SELECT Transaction_Id, Customer_Id, Transaction_Date,
  count(*) OVER w AS Txn_Count_7d, (sum(Amount) OVER w)::bigint AS Amount_7d
FROM t WINDOW w AS (PARTITION BY Customer_Id ORDER BY Transaction_Date
  RANGE BETWEEN INTERVAL 6 DAYS PRECEDING AND CURRENT ROW)
"""

LOGIN_FAILURE_STREAKS_SQL = f"""
WITH s AS (
  SELECT Customer_Id, Login_Time, coalesce(Status = 'Failed', false) AS failed,
    row_number() OVER (PARTITION BY Customer_Id ORDER BY Login_Time, Log_Id ASC NULLS FIRST) AS rn
  FROM ({silver_sql('digital_logs', LOGIN_COLUMNS)}) WHERE Customer_Id IS NOT NULL AND Login_Time IS NOT NULL),
f AS (SELECT *, rn - row_number() OVER (PARTITION BY Customer_Id ORDER BY rn) AS grp FROM s WHERE failed)
SELECT Customer_Id, min(Login_Time) AS Streak_Start, max(Login_Time) AS Streak_End, count(*) AS Failed_Attempts
FROM f GROUP BY Customer_Id, grp HAVING count(*) >= 3
"""

FRAUD_PRIOR_SESSION_SQL = f"""
WITH e AS (
  SELECT event_id AS Event_Id, customer_id AS Customer_Id, {q.strict_timestamp('"timestamp"')} AS Event_Time
  FROM (SELECT DISTINCT * FROM fraud_events)),
e2 AS (SELECT * FROM e WHERE Customer_Id IS NOT NULL AND Event_Time IS NOT NULL),
s AS (SELECT Customer_Id, Login_Time, Log_Id FROM ({silver_sql('digital_logs', LOGIN_COLUMNS)})
      WHERE Customer_Id IS NOT NULL AND Login_Time IS NOT NULL),
m AS (SELECT e2.Event_Id, s.Log_Id, s.Login_Time
      FROM e2 JOIN s ON e2.Customer_Id = s.Customer_Id AND s.Login_Time <= e2.Event_Time
      QUALIFY row_number() OVER (PARTITION BY e2.Event_Id ORDER BY s.Login_Time DESC, s.Log_Id DESC NULLS LAST) = 1)
SELECT e2.Event_Id, e2.Customer_Id, e2.Event_Time, m.Log_Id, m.Login_Time,
  date_diff('second', m.Login_Time, e2.Event_Time) AS Seconds_Since_Login
FROM e2 LEFT JOIN m USING (Event_Id)
"""


# --- risk and dormancy --------------------------------------------------------------

KYC_RISK_ORDER = {"High Risk": 3, "Medium Risk": 2, "Low Risk": 1}


def customer_risk_profile(customers: DataFrame, kyc: DataFrame, fraud: DataFrame, loans: DataFrame,
                          cards: DataFrame, sessions: DataFrame) -> DataFrame:
    """One row per customer with the risk signals of every product and a tier.

    KYC_Risk is the worst KYC risk category of the customer's documents.
    Risk_Tier is 'High' when KYC_Risk is 'High Risk', or there are three or
    more high-risk fraud events, or an over-limit card together with an
    overdue open loan; 'Medium' when any one of these signals (or a 'Medium
    Risk' KYC) is present; 'Low' otherwise.  Each signal is aggregated per
    customer before the one-to-one joins."""
    rank = F.create_map(*[x for k, v in KYC_RISK_ORDER.items() for x in (F.lit(k), F.lit(v))])
    names = F.create_map(*[x for k, v in KYC_RISK_ORDER.items() for x in (F.lit(v), F.lit(k))])

    def per_customer(df, *aggs):
        return df.where(F.col(KEY).isNotNull()).groupBy(KEY).agg(*aggs)

    parts = [
        per_customer(kyc, F.max(rank[F.col("KYC_Risk_Category")]).alias("_kyc_rank")),
        per_customer(fraud, F.count_if(F.col("High_Risk_Fraud_Flag") == "Yes").alias("High_Risk_Fraud_Events"),
                     F.max("Fraud_Score").alias("Max_Fraud_Score")),
        per_customer(loans, F.count_if((F.col("Overdue_Flag") == "Yes")
                                       & ~F.coalesce(F.col("Loan_Status") == "Closed", F.lit(False)))
                     .alias("Overdue_Open_Loans")),
        per_customer(cards, F.sum("Over_Limit_Flag").cast("long").alias("Over_Limit_Cards")),
        per_customer(sessions, F.sum("Failed_Login_Flag").cast("long").alias("Failed_Logins")),
    ]
    out = customers.where(F.col(KEY).isNotNull()).select(KEY)
    for p in parts:
        out = out.join(p, KEY, "left")
    out = out.fillna(0, subset=["High_Risk_Fraud_Events", "Overdue_Open_Loans", "Over_Limit_Cards", "Failed_Logins"])
    kyc_risk = names[F.col("_kyc_rank")]
    high = (kyc_risk == "High Risk") | (F.col("High_Risk_Fraud_Events") >= 3) | (
        (F.col("Over_Limit_Cards") >= 1) & (F.col("Overdue_Open_Loans") >= 1))
    medium = (kyc_risk == "Medium Risk") | (F.col("High_Risk_Fraud_Events") >= 1) | (
        F.col("Over_Limit_Cards") >= 1) | (F.col("Overdue_Open_Loans") >= 1)
    return out.select(
        KEY, kyc_risk.alias("KYC_Risk"), "High_Risk_Fraud_Events", "Max_Fraud_Score", "Overdue_Open_Loans",
        "Over_Limit_Cards", "Failed_Logins",
        F.when(F.coalesce(high, F.lit(False)), "High").when(F.coalesce(medium, F.lit(False)), "Medium")
        .otherwise("Low").alias("Risk_Tier"),
    )


def dormant_accounts(accounts: DataFrame, transactions: DataFrame, sessions: DataFrame,
                     as_of, days: int = 90) -> DataFrame:
    """Active accounts whose customer made no transaction and no login in the
    ``days`` days up to ``as_of`` (inclusive), with the last activity dates."""
    last_txn = transactions.where(F.col(KEY).isNotNull() & (F.col("Transaction_Date") <= F.lit(as_of))).groupBy(
        KEY).agg(F.max("Transaction_Date").alias("Last_Transaction_Date"))
    last_login = sessions.where(F.col(KEY).isNotNull()).withColumn("_d", utc_date("Login_Time")).where(
        F.col("_d") <= F.lit(as_of)).groupBy(KEY).agg(F.max("_d").alias("Last_Login_Date"))
    acc = accounts.where(F.col("Account_Status") == "Active").select(KEY, "Account_Number", "Account_Type")
    j = acc.join(last_txn, KEY, "left").join(last_login, KEY, "left")
    last = F.greatest("Last_Transaction_Date", "Last_Login_Date")
    since = F.datediff(F.lit(as_of), last)
    return j.where(last.isNull() | (since > days)).select(
        "Account_Number", KEY, "Account_Type", "Last_Transaction_Date", "Last_Login_Date",
        since.alias("Days_Since_Activity"),
    )


# KYC matches and success codes as they are recorded (``Rules.corrected``)
_RECORDED_KYC = _E["kyc"].replace("_Match = 'Y'", "_Match IN ('Y', 'Yes')").replace("_Match <> 'Y'", "_Match NOT IN ('Y', 'Yes')")

CUSTOMER_RISK_PROFILE_SQL = f"""
WITH k AS (SELECT Customer_Id, max(CASE KYC_Risk_Category WHEN 'High Risk' THEN 3 WHEN 'Medium Risk' THEN 2
             WHEN 'Low Risk' THEN 1 END) AS r FROM ({_RECORDED_KYC}) WHERE Customer_Id IS NOT NULL GROUP BY 1),
f AS (SELECT Customer_Id, count(*) FILTER (WHERE High_Risk_Fraud_Flag = 'Yes') AS h, max(Fraud_Score) AS m
      FROM ({_E['fraud_events']}) WHERE Customer_Id IS NOT NULL GROUP BY 1),
l AS (SELECT Customer_Id, count(*) FILTER (WHERE Overdue_Flag = 'Yes' AND NOT coalesce(Loan_Status = 'Closed', false)) AS o
      FROM ({_E['loans']}) WHERE Customer_Id IS NOT NULL GROUP BY 1),
c AS (SELECT Customer_Id, sum(Over_Limit_Flag)::bigint AS ol FROM ({_E['credit_card']})
      WHERE Customer_Id IS NOT NULL GROUP BY 1),
s AS (SELECT Customer_Id, sum(Failed_Login_Flag)::bigint AS fl FROM ({_E['digital_logs']})
      WHERE Customer_Id IS NOT NULL GROUP BY 1),
j AS (SELECT u.Customer_Id, CASE k.r WHEN 3 THEN 'High Risk' WHEN 2 THEN 'Medium Risk' WHEN 1 THEN 'Low Risk' END AS KYC_Risk,
        coalesce(f.h, 0) AS High_Risk_Fraud_Events, f.m AS Max_Fraud_Score, coalesce(l.o, 0) AS Overdue_Open_Loans,
        coalesce(c.ol, 0)::bigint AS Over_Limit_Cards, coalesce(s.fl, 0)::bigint AS Failed_Logins
      FROM ({_E['customers']}) u LEFT JOIN k USING (Customer_Id) LEFT JOIN f USING (Customer_Id)
        LEFT JOIN l USING (Customer_Id) LEFT JOIN c USING (Customer_Id) LEFT JOIN s USING (Customer_Id)
      WHERE u.Customer_Id IS NOT NULL)
SELECT *, CASE WHEN coalesce(KYC_Risk = 'High Risk' OR High_Risk_Fraud_Events >= 3
                  OR (Over_Limit_Cards >= 1 AND Overdue_Open_Loans >= 1), false) THEN 'High'
               WHEN coalesce(KYC_Risk = 'Medium Risk' OR High_Risk_Fraud_Events >= 1 OR Over_Limit_Cards >= 1
                  OR Overdue_Open_Loans >= 1, false) THEN 'Medium' ELSE 'Low' END AS Risk_Tier
FROM j
"""

DORMANT_ACCOUNTS_SQL = f"""
WITH t AS (SELECT Customer_Id, max(Transaction_Date) AS Last_Transaction_Date FROM ({_S['atm_pos']})
           WHERE Customer_Id IS NOT NULL AND Transaction_Date <= {q.date_lit(DEFAULT_SNAPSHOT_DATE)} GROUP BY 1),
s AS (SELECT Customer_Id, max(Login_Time::date) AS Last_Login_Date FROM ({silver_sql('digital_logs', LOGIN_COLUMNS)})
      WHERE Customer_Id IS NOT NULL AND Login_Time::date <= {q.date_lit(DEFAULT_SNAPSHOT_DATE)} GROUP BY 1),
a AS (SELECT Account_Number, Customer_Id, Account_Type FROM ({silver_sql('accounts', ACCOUNT_COLUMNS)}) WHERE Account_Status = 'Active'),
j AS (SELECT a.Account_Number, a.Customer_Id, a.Account_Type, t.Last_Transaction_Date, s.Last_Login_Date,
        (greatest(t.Last_Transaction_Date, s.Last_Login_Date) IS NULL) AS never,
        ({q.date_lit(DEFAULT_SNAPSHOT_DATE)} - greatest(t.Last_Transaction_Date, s.Last_Login_Date))::int AS d
      FROM a LEFT JOIN t ON a.Customer_Id = t.Customer_Id LEFT JOIN s ON a.Customer_Id = s.Customer_Id)
SELECT Account_Number, Customer_Id, Account_Type, Last_Transaction_Date, Last_Login_Date, d AS Days_Since_Activity
FROM j WHERE never OR d > 90
"""


def merchant_spend_by_category(txn: DataFrame) -> DataFrame:
    """Point-of-sale purchases per month and merchant category: purchases,
    spend, mean ticket and failed purchases (a null category is its own group)."""
    pos = txn.where(F.col("Transaction_Type") == "POS Purchase")
    return pos.groupBy("Year", "Month", "Merchant_Category").agg(
        F.count("Transaction_Id").alias("Purchases"),
        F.sum("Amount").cast("long").alias("Spend"),
        F.avg("Amount").alias("Average_Ticket"),
        F.sum("Failed_Transaction_Flag").cast("long").alias("Failed_Purchases"),
    )


MERCHANT_SPEND_BY_CATEGORY_SQL = f"""
SELECT Year, Month, Merchant_Category, count(Transaction_Id) AS Purchases, sum(Amount)::bigint AS Spend,
  avg(Amount) AS Average_Ticket, (count(*) FILTER (WHERE Response_Code NOT IN ('00', 'Success')))::bigint AS Failed_Purchases
FROM ({_E['atm_pos']}) WHERE Transaction_Type = 'POS Purchase' GROUP BY Year, Month, Merchant_Category
"""
