"""Silver tables: one clean, typed row per key for each raw banking table.

Each builder takes the raw ``DataFrame`` (declared schema) and applies, in one
projection after the dedup aggregate: renames, date/time parsing, title case
of categorical text and the per-table fixes.  Values not named in a rule pass
through unchanged.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from vaultline.functions import duck_sql as q
from vaultline.functions.columns import readable_label, strict_date, strict_utc_timestamp, title_case
from vaultline.functions.rules import DEFAULT_RULES, Rules
from vaultline.operators.cleaning import dedup_by_key, gender_from_first_name
from vaultline.sources.schemas import KEY_ROWS_ARE_COPIES, RAW_KEYS, RAW_SCHEMAS, RENAMES

# Raw columns title-cased in silver, per raw table.
TITLE_CASED = {
    "atm_pos": ("response_code",),
    "credit_card": ("card_type", "card_status"),
    "loans": ("loan_type", "loan_status", "payment_frequency", "collateral_flag", "risk_category"),
    "kyc": ("document_type", "verification_status", "verification_method", "address_match", "name_match"),
    "digital_logs": ("action_type", "status"),
}
DATE_TEXT = {"kyc": ("issue_date", "expiry_date", "uploaded_date")}
TIMESTAMP_TEXT = {"digital_logs": ("login_time", "logout_time")}
# Raw columns that queries about logins in order of time read.
LOGIN_COLUMNS = ("customer_id", "login_time", "status")


def columns_read(table: str, columns: Sequence[str] | None) -> list[str]:
    """The key and the given raw columns of a table, or all of them."""
    return list(dict.fromkeys([RAW_KEYS[table], *columns])) if columns else list(RENAMES[table])


def silver_columns(table: str, rules: Rules = DEFAULT_RULES, columns: Sequence[str] | None = None) -> list[Column]:
    """The silver projection of a raw table: renamed, parsed and cleaned columns."""
    cols = []
    for raw in columns_read(table, columns):
        name = RENAMES[table][raw]
        c = F.col(raw)
        if raw in TITLE_CASED.get(table, ()):
            c = title_case(c)
        elif raw in DATE_TEXT.get(table, ()):
            c = strict_date(c)
        elif raw in TIMESTAMP_TEXT.get(table, ()):
            c = strict_utc_timestamp(c)
        elif table == "atm_pos" and raw == "transaction_type":
            c = readable_label(c)
        elif table == "customers" and raw == "gender":
            c = gender_from_first_name("full_name", "gender", rules.male_names, rules.female_names)
        elif table == "fraud_events" and raw == "timestamp":
            # calendar date of an exact 'yyyy-MM-dd HH:mm:ss' UTC text
            c = F.when(strict_utc_timestamp(c).isNotNull(), F.to_date(F.substring(c, 1, 10)))
        cols.append(c.alias(name))
    return cols


def silver_table(raw: DataFrame, table: str, rules: Rules = DEFAULT_RULES, repeatable: bool = True,
                 columns: Sequence[str] | None = None) -> DataFrame:
    """Silver snapshot of one raw table: dedup on its key, then clean.

    Where rows of one key differ, ``repeatable=True`` keeps the smallest whole
    row, the same on every run, which needs every column of the table, or
    those named in ``columns`` (raw names; the key is always among them) where
    a query uses no others;
    ``repeatable=False`` keeps any one whole row and lets a query read only
    the columns it uses.  Tables whose same-key rows are copies always take
    the cheaper path, since every choice is the same row."""
    any_row = table in KEY_ROWS_ARE_COPIES or not repeatable
    deduped = dedup_by_key(raw.select(*columns_read(table, columns)), RAW_KEYS[table], rows_are_copies=any_row)
    return deduped.select(*silver_columns(table, rules, columns))


def silver_customers(raw: DataFrame, rules: Rules = DEFAULT_RULES) -> DataFrame:
    """One row per customer_id; Customer_Gender set from listed first names."""
    return silver_table(raw, "customers", rules)


def silver_accounts(raw: DataFrame) -> DataFrame:
    """One row per account number, renamed; values unchanged."""
    return silver_table(raw, "accounts")


def silver_transactions(raw: DataFrame) -> DataFrame:
    """One row per transaction; readable type labels, title-cased response code."""
    return silver_table(raw, "atm_pos")


def silver_cards(raw: DataFrame) -> DataFrame:
    """One row per card number; title-cased card type and status."""
    return silver_table(raw, "credit_card")


def silver_loans(raw: DataFrame) -> DataFrame:
    """One row per loan; title-cased type, status, frequency, collateral, risk."""
    return silver_table(raw, "loans")


def silver_kyc(raw: DataFrame) -> DataFrame:
    """One row per KYC id; strict yyyy-MM-dd dates, title-cased categories."""
    return silver_table(raw, "kyc")


def silver_sessions(raw: DataFrame) -> DataFrame:
    """One row per log id; login and logout parsed as UTC timestamps."""
    return silver_table(raw, "digital_logs")


def silver_fraud(raw: DataFrame) -> DataFrame:
    """One row per event id; event time reduced to its calendar date."""
    return silver_table(raw, "fraud_events")


# ---------------------------------------------------------------------------
# DuckDB statements of the same results, over views named like the raw tables.


def silver_sql(table: str, columns: Sequence[str] | None = None, rules: Rules = DEFAULT_RULES) -> str:
    cols = []
    for raw in columns_read(table, columns):
        name = RENAMES[table][raw]
        c = f'"{raw}"'
        if raw in TITLE_CASED.get(table, ()):
            c = q.title(c)
        elif raw in DATE_TEXT.get(table, ()):
            c = q.strict_date(c)
        elif raw in TIMESTAMP_TEXT.get(table, ()):
            c = q.strict_timestamp(c)
        elif table == "atm_pos" and raw == "transaction_type":
            c = q.readable_label(c)
        elif table == "customers" and raw == "gender":
            first = "split_part(full_name, ' ', 1)"
            male = ", ".join(f"'{n}'" for n in rules.male_names)
            female = ", ".join(f"'{n}'" for n in rules.female_names)
            c = f"CASE WHEN {first} IN ({male}) THEN 'Male' WHEN {first} IN ({female}) THEN 'Female' ELSE gender END"
        elif table == "fraud_events" and raw == "timestamp":
            c = f"{q.strict_timestamp(c)}::date"
        cols.append(f'{c} AS "{name}"')
    src = q.first_row_per_key(table, RAW_KEYS[table], columns or RAW_SCHEMAS[table].fieldNames())
    return f"SELECT {', '.join(cols)} FROM {src}"


SILVER_CUSTOMERS_SQL = silver_sql("customers")
SILVER_ACCOUNTS_SQL = silver_sql("accounts")
SILVER_TRANSACTIONS_SQL = silver_sql("atm_pos")
SILVER_CARDS_SQL = silver_sql("credit_card")
SILVER_LOANS_SQL = silver_sql("loans")
SILVER_KYC_SQL = silver_sql("kyc")
SILVER_SESSIONS_SQL = silver_sql("digital_logs")
SILVER_FRAUD_SQL = silver_sql("fraud_events")

SILVER_SQL = {
    "customers": SILVER_CUSTOMERS_SQL,
    "accounts": SILVER_ACCOUNTS_SQL,
    "atm_pos": SILVER_TRANSACTIONS_SQL,
    "credit_card": SILVER_CARDS_SQL,
    "loans": SILVER_LOANS_SQL,
    "kyc": SILVER_KYC_SQL,
    "digital_logs": SILVER_SESSIONS_SQL,
    "fraud_events": SILVER_FRAUD_SQL,
}
