"""What was known of a customer at a point in time.

One customer may hold a large share of all rows, so nothing here orders or pairs
a customer's whole history in one task: work is split by day or hour as well, and
only totals for each day or month pass through windows over a customer.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from vaultline.functions import duck_sql as q
from vaultline.functions.columns import TIME_OF_DAY_PATTERN, strict_date, strict_utc_timestamp
from vaultline.operators.silver import silver_sql


def utc_midnight(day: str | Column) -> Column:
    """A date's first instant in UTC, whatever the session's time zone."""
    return F.timestamp_seconds(F.unix_date(day) * 86_400)


def seconds_of_day(text: str) -> Column:
    """Seconds since midnight of a time of day such as '7:5' or '07:05:00.000'; null if it is none."""
    hours, minutes, seconds = (F.regexp_extract(text, TIME_OF_DAY_PATTERN, i).try_cast("int") for i in (1, 2, 4))
    seconds = F.coalesce(seconds, F.lit(0))
    return F.when(F.col(text).rlike(TIME_OF_DAY_PATTERN) & (hours < 24) & (minutes < 60) & (seconds < 60), hours * 3600 + minutes * 60 + seconds)


def transaction_time(day: str, time: str, default: Column | None = None) -> Column:
    """Instant of a transaction; ``default`` seconds stand for an unreadable time of day."""
    seconds = seconds_of_day(time)
    return F.timestamp_seconds(F.unix_date(day) * 86_400 + (seconds if default is None else F.coalesce(seconds, default)))


def together(tables: Mapping[str, DataFrame], columns: list[str]) -> DataFrame:
    """The tables' ``columns`` in one table, each row with its ``Source_Table``."""
    result = None
    for name, rows in tables.items():
        part = rows.select(F.lit(name).alias("Source_Table"), *columns)
        result = part if result is None else result.unionByName(part)
    return result


# --- the customer's file on the day of a transaction ---------------------------------

def documents_by_bucket(kyc: DataFrame, first, last) -> tuple[DataFrame, DataFrame]:
    """The best valid document for each customer and whole month, and for each
    customer and day of the months in which a document begins or ends.

    Only buckets between ``first`` and ``last`` are written out."""
    issued, expires = strict_date("issue_date"), strict_date("expiry_date")
    papers = kyc.where("customer_id is not null and kyc_id is not null").select(
        "customer_id", F.struct(issued.alias("issued"), expires.alias("expires"), "kyc_id").alias("document"),
        F.greatest(issued, F.lit(first)).alias("start"), F.least(expires, F.lit(last)).alias("end"), issued.alias("issued"), expires.alias("expires"),
    ).where("issued <= expires and start <= end")
    months = F.explode(F.sequence(F.trunc("start", "month"), F.trunc("end", "month"), F.make_ym_interval(months=F.lit(1))))
    monthly = papers.select("customer_id", "document", "start", "end", "issued", "expires", months.alias("month"))
    whole = (F.col("issued") <= F.col("month")) & (F.last_day("month") <= F.col("expires"))
    days = F.explode(F.sequence(F.greatest("start", "month"), F.least("end", F.last_day("month"))))
    return (
        monthly.where(whole).groupBy("customer_id", "month").agg(F.max("document").alias("all_month")),
        monthly.where(~whole).select("customer_id", "document", days.alias("day")).groupBy("customer_id", "day").agg(F.max("document").alias("that_day")),
    )


def customer_state_at_transaction(transactions: Mapping[str, DataFrame], kyc: DataFrame, accounts: DataFrame, loans: DataFrame) -> DataFrame:
    """Each transaction with the customer's valid document, accounts and loans as of its day.

    ``transactions`` gives the raw rows of each transaction table.  Of several
    valid documents the one issued last counts, then the one that expires last,
    then the greatest id.
    """
    rows = together(
        {name: table.select("transaction_id", "customer_id", "transaction_date").dropDuplicates(["transaction_id"]) for name, table in transactions.items()},
        ["transaction_id", "customer_id", F.col("transaction_date").alias("day")]).where("customer_id is not null and day is not null")
    asked = rows.select("customer_id", "day").distinct()
    first, last = asked.agg(F.min("day"), F.max("day")).first()
    if first is None:
        first = last = F.current_date()
    all_month, that_day = documents_by_bucket(kyc, first, last)

    opened = accounts.where("account_open_date is not null").groupBy("customer_id", "account_no").agg(F.min("account_open_date").alias("day"))
    taken = loans.where("disbursement_date is not null").select("customer_id", "loan_id", "loan_amount", F.col("disbursement_date").alias("day")).distinct()
    zero = F.lit(0).cast("long")
    changes = (
        opened.select("customer_id", "day", F.lit(1).alias("accounts"), zero.alias("loans"), zero.alias("lent"))
        .unionByName(taken.select("customer_id", "day", zero.alias("accounts"), F.lit(1).alias("loans"), F.coalesce("loan_amount", zero).alias("lent")))
        .unionByName(asked.select("customer_id", "day", zero.alias("accounts"), zero.alias("loans"), zero.alias("lent")))
    )
    # one row for each customer and day goes through the window
    so_far = Window.partitionBy("customer_id").orderBy("day")
    totals = changes.groupBy("customer_id", "day").agg(*[F.sum(c).alias(c) for c in ("accounts", "loans", "lent")])
    totals = totals.select("customer_id", "day", *[F.sum(c).over(so_far).alias(c) for c in ("accounts", "loans", "lent")])

    document = F.greatest("all_month", "that_day")
    return (
        rows.join(totals, ["customer_id", "day"]).join(that_day, ["customer_id", "day"], "left")
        .withColumn("month", F.trunc("day", "month")).join(all_month, ["customer_id", "month"], "left")
        .select("Source_Table", F.col("transaction_id").alias("Transaction_Id"), F.col("customer_id").alias("Customer_Id"), F.col("day").alias("Transaction_Date"),
                document["kyc_id"].alias("KYC_Id"), document["expires"].alias("Expiry_Date"),
                F.col("accounts").alias("Accounts_Opened"), F.col("loans").alias("Loans_Taken"), F.col("lent").alias("Amount_Lent"))
    )


_TRANSACTIONS = " UNION ".join(
    f"SELECT DISTINCT '{t}' AS src, transaction_id, customer_id, transaction_date AS d FROM {t} WHERE customer_id IS NOT NULL AND transaction_date IS NOT NULL"
    for t in ("atm_pos", "partner_atm_pos"))
CUSTOMER_STATE_SQL = f"""
WITH t AS ({_TRANSACTIONS}),
k AS (SELECT t.src, t.transaction_id, k.kyc_id, {q.strict_date('expiry_date')} AS expires FROM t JOIN kyc k ON k.customer_id = t.customer_id
  AND {q.strict_date('issue_date')} <= d AND {q.strict_date('expiry_date')} >= d AND kyc_id IS NOT NULL
  QUALIFY row_number() OVER (PARTITION BY t.src, t.transaction_id ORDER BY issue_date DESC, expiry_date DESC, kyc_id DESC) = 1),
a AS (SELECT t.src, t.transaction_id, count(DISTINCT account_no) AS n FROM t JOIN accounts a ON a.customer_id = t.customer_id AND account_open_date <= d GROUP BY ALL),
l AS (SELECT t.src, t.transaction_id, count(*) AS n, sum(coalesce(loan_amount, 0)) AS lent
  FROM t JOIN (SELECT DISTINCT * FROM loans) l ON l.customer_id = t.customer_id AND disbursement_date <= d GROUP BY ALL)
SELECT t.src AS Source_Table, t.transaction_id AS Transaction_Id, customer_id AS Customer_Id, d AS Transaction_Date, kyc_id AS KYC_Id, expires AS Expiry_Date,
  coalesce(a.n, 0) AS Accounts_Opened, coalesce(l.n, 0) AS Loans_Taken, coalesce(lent, 0)::bigint AS Amount_Lent
FROM t LEFT JOIN k USING (src, transaction_id) LEFT JOIN a USING (src, transaction_id) LEFT JOIN l USING (src, transaction_id)
"""


# --- everything dated in one timeline --------------------------------------------------

# Record id and time of an entry, for each table.
DATED = {
    "accounts": ("account_no", lambda: utc_midnight("account_open_date")),
    "loans": ("loan_id", lambda: utc_midnight("disbursement_date")),
    "kyc": ("kyc_id", lambda: utc_midnight(strict_date("issue_date"))),
    "atm_pos": ("transaction_id", lambda: transaction_time("transaction_date", "transaction_time", F.lit(0))),
    "partner_atm_pos": ("transaction_id", lambda: transaction_time("transaction_date", "transaction_time", F.lit(0))),
    "digital_logs": ("log_id", lambda: strict_utc_timestamp("login_time")),
    "fraud_events": ("event_id", lambda: strict_utc_timestamp("timestamp")),
    "partner_fraud_events": ("event_id", lambda: strict_utc_timestamp("timestamp")),
}


def customer_timeline(tables: Mapping[str, DataFrame]) -> DataFrame:
    """All dated records of each customer, numbered by time, then table and record id.

    ``tables`` holds the raw rows of each table in ``DATED``.  Entries are numbered
    within 30 days of a customer, on top of the number of entries before them.
    """
    entries = together(
        {name: rows.select("customer_id", F.col(DATED[name][0]).alias("Record_Id"), DATED[name][1]().alias("Event_Time")) for name, rows in tables.items()},
        [F.col("customer_id").alias("Customer_Id"), "Record_Id", "Event_Time"],
    ).dropna(subset=["Customer_Id", "Record_Id", "Event_Time"]).distinct().withColumn("month", F.floor(F.unix_timestamp("Event_Time") / (30 * 86_400)))
    months = entries.groupBy("Customer_Id", "month").agg(F.count("*").alias("n"))
    before = months.select("Customer_Id", "month", (F.sum("n").over(Window.partitionBy("Customer_Id").orderBy("month")) - F.col("n")).alias("before"))
    order = Window.partitionBy("Customer_Id", "month").orderBy("Event_Time", "Source_Table", "Record_Id")
    return entries.withColumn("place", F.row_number().over(order)).join(before, ["Customer_Id", "month"]).select(
        "Customer_Id", (F.col("before") + F.col("place")).alias("Entry_Number"), "Event_Time", "Source_Table", "Record_Id")


_TIME_OF_DAY = (
    "CASE WHEN regexp_full_match(transaction_time, '[0-9]{1,2}:[0-9]{1,2}(:[0-9]{1,2}(\\.[0-9]+)?)?') THEN "
    "try_strptime(printf('%02d:%02d:%02d', split_part(transaction_time, ':', 1)::int, split_part(transaction_time, ':', 2)::int, "
    "coalesce(try_cast(split_part(split_part(transaction_time, ':', 3), '.', 1) AS int), 0)), '%H:%M:%S')::time END")
_DATED_SQL = {
    "accounts": ("account_no", "account_open_date::timestamp"), "loans": ("loan_id", "disbursement_date::timestamp"),
    "kyc": ("kyc_id", f"{q.strict_date('issue_date')}::timestamp"), "digital_logs": ("log_id", q.strict_timestamp("login_time")),
    **{t: ("transaction_id", f"transaction_date + coalesce({_TIME_OF_DAY}, TIME '00:00:00')") for t in ("atm_pos", "partner_atm_pos")},
    **{t: ("event_id", q.strict_timestamp('"timestamp"')) for t in ("fraud_events", "partner_fraud_events")},
}
CUSTOMER_TIMELINE_SQL = (
    "SELECT c AS Customer_Id, row_number() OVER (PARTITION BY c ORDER BY happened, src, id) AS Entry_Number, happened AS Event_Time, src AS Source_Table, id AS Record_Id FROM ("
    + " UNION ".join(f"SELECT '{t}' AS src, customer_id AS c, {key} AS id, {time} AS happened FROM {t}" for t, (key, time) in _DATED_SQL.items())
    + ") WHERE c IS NOT NULL AND id IS NOT NULL AND happened IS NOT NULL")


# --- cards used in two places at once ---------------------------------------------------

# Raw transaction columns that the search reads.
CARD_USE_COLUMNS = ("customer_id", "transaction_type", "transaction_date", "transaction_time", "city")


def card_in_two_cities(transactions: Mapping[str, DataFrame], minutes: int = 60) -> DataFrame:
    """Pairs of a customer's card transactions in different cities at most ``minutes`` apart.

    ``transactions`` holds the cleaned rows of each table.  A transaction looks
    ahead within its own stretch of ``minutes`` and the next one; stretches in
    which the customer stays in one city are left out before pairs are made.
    """
    rows = together(transactions, ["Transaction_Id", "Customer_Id", "City", "Transaction_Type", transaction_time("Transaction_Date", "Transaction_Time").alias("Time")])
    used = rows.where(
        F.col("Transaction_Type").isin("ATM Withdrawal", "POS Purchase") & F.col("Customer_Id").isNotNull() & F.col("Time").isNotNull() & (F.trim("City") != "")
    ).withColumns({"place": F.lower(F.trim("City")), "stretch": F.floor(F.unix_timestamp("Time") / (60 * minutes))})
    # a stretch here is a pair of neighbouring ones, named for the second
    seen = used.select("Customer_Id", "place", F.explode(F.array("stretch", F.col("stretch") + 1)).alias("stretch"))
    moving = seen.groupBy("Customer_Id", "stretch").agg(F.min("place").alias("low"), F.max("place").alias("high")).where("low < high").select("Customer_Id", "stretch")
    columns = ["Source_Table", "Transaction_Id", "Time", "City", "place"]
    first = used.withColumn("stretch", F.explode(F.array("stretch", F.col("stretch") + 1))).select("Customer_Id", "stretch", F.struct(*columns).alias("a"))
    second = used.join(moving, ["Customer_Id", "stretch"], "left_semi").select("Customer_Id", "stretch", F.struct(*columns).alias("b"))
    order = [F.struct(f"{x}.Time", f"{x}.Source_Table", f"{x}.Transaction_Id") for x in "ab"]
    close = F.unix_timestamp("b.Time") - F.unix_timestamp("a.Time") <= 60 * minutes
    pairs = first.join(second, ["Customer_Id", "stretch"]).where((order[0] < order[1]) & close & (F.col("a.place") != F.col("b.place")))
    names = {"Source_Table": "Source", "Transaction_Id": "Transaction_Id", "Time": "Time", "City": "City"}
    return pairs.select("Customer_Id", *[F.col(f"{x}.{c}").alias(f"{which}_{name}") for x, which in (("a", "First"), ("b", "Second")) for c, name in names.items()])


_SILVER = silver_sql("atm_pos", CARD_USE_COLUMNS)
_USED = " UNION ALL ".join(
    f"SELECT '{t}' AS src, Transaction_Id AS id, Customer_Id AS c, City AS city, Transaction_Date + {_TIME_OF_DAY} AS happened FROM ({_SILVER.replace('FROM atm_pos', f'FROM {t}')}) "
    "WHERE Transaction_Type IN ('ATM Withdrawal', 'POS Purchase') AND trim(City, ' ') <> ''" for t in ("atm_pos", "partner_atm_pos"))
CARD_IN_TWO_CITIES_SQL = f"""
WITH u AS ({_USED})
SELECT a.c AS Customer_Id, a.src AS First_Source, a.id AS First_Transaction_Id, a.happened AS First_Time, a.city AS First_City,
  b.src AS Second_Source, b.id AS Second_Transaction_Id, b.happened AS Second_Time, b.city AS Second_City
FROM u a JOIN u b ON a.c = b.c AND (a.happened, a.src, a.id) < (b.happened, b.src, b.id) AND b.happened <= a.happened + INTERVAL 60 MINUTE
  AND lower(trim(a.city, ' ')) <> lower(trim(b.city, ' '))
"""
