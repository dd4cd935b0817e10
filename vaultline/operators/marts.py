"""Joined marts: gold rows with their customers' related records attached.

All marts are left outer equi-joins on ``Customer_Id``, applied in turn to the
first input.  Each left row appears once per matching row of every side (or
once with that side's columns null), so the grain is the product of the
per-customer match counts and measures must not be summed over a mart.  A null
``Customer_Id`` never matches.

Every join shares the one key, so after the first shuffle the accumulated left
side stays hash-partitioned on ``Customer_Id`` and later joins only shuffle
their right sides.  Sides are never broadcast by hint: each grows with the
number of customers, and Spark's own size check decides.  A very hot customer
is split by adaptive execution's skew-join handling.

Columns repeated across inputs are renamed on the side that brings them, so a
mart can be written to columnar storage.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame

from vaultline.operators.enrich import ENRICHED_SQL
from vaultline.operators.summaries import CARD_PORTFOLIO_SQL, DAILY_TRANSACTIONS_SQL

KEY = "Customer_Id"


def left_join_chain(left: DataFrame, sides: Sequence[tuple[DataFrame, Mapping[str, str]]],
                    join_order: Sequence[int] | None = None) -> DataFrame:
    """``left`` joined in turn with every side on Customer_Id, keeping all left
    rows; each side's columns listed in its mapping are renamed first.

    Left outer joins on one key commute, so ``join_order`` (positions in
    ``sides``) may join sides with one row per customer before the ones that
    multiply rows; the columns are then put back in declared order."""
    renamed = [side.withColumnsRenamed(dict(renames)) for side, renames in sides]
    out = left
    for i in (join_order if join_order is not None else range(len(renamed))):
        out = out.join(renamed[i], KEY, "left")
    declared = [KEY] + [c for c in left.columns if c != KEY]
    for side in renamed:
        declared += [c for c in side.columns if c != KEY]
    return out.select(*declared)


def account_analytics(accounts: DataFrame, customers: DataFrame) -> DataFrame:
    """Each gold account with its customer's profile."""
    return left_join_chain(accounts, [(customers, {})])


def transaction_analytics(customers: DataFrame, daily: DataFrame, cards: DataFrame) -> DataFrame:
    """Each gold customer with their daily transaction summaries and card portfolio."""
    return left_join_chain(customers, [(daily, {"City": "Txn_City", "State": "Txn_State"}), (cards, {})],
                           join_order=[1, 0])


def loan_analytics(loans: DataFrame, customers: DataFrame) -> DataFrame:
    """Each gold loan with its borrower's profile."""
    return left_join_chain(loans, [(customers, {})])


def kyc_analytics(kyc: DataFrame, customers: DataFrame) -> DataFrame:
    """Each gold KYC row with its customer's profile."""
    return left_join_chain(kyc, [(customers, {})])


def fraud_analytics(fraud: DataFrame, sessions: DataFrame, daily: DataFrame) -> DataFrame:
    """Every fraud event paired with every session and every daily transaction
    summary of the same customer (no time or transaction link)."""
    return left_join_chain(
        fraud, [(sessions, {}), (daily, {"City": "Txn_City", "Device_Type": "Txn_Device_Type"})]
    )


# ---------------------------------------------------------------------------
# DuckDB statements of the same results over the raw tables.


def _chain_sql(left: str, sides: list[tuple[str, dict[str, str]]]) -> str:
    sql = f"SELECT * FROM ({left}) t0"
    for i, (side, renames) in enumerate(sides, start=1):
        cols = "*" if not renames else "* RENAME (" + ", ".join(f"{a} AS {b}" for a, b in renames.items()) + ")"
        sql += f" LEFT JOIN (SELECT {cols} FROM ({side})) t{i} USING (Customer_Id)"
    return f"SELECT Customer_Id, * EXCLUDE (Customer_Id) FROM ({sql})"


_E = ENRICHED_SQL

ACCOUNT_ANALYTICS_SQL = _chain_sql(_E["accounts"], [(_E["customers"], {})])
TRANSACTION_ANALYTICS_SQL = _chain_sql(
    _E["customers"], [(DAILY_TRANSACTIONS_SQL, {"City": "Txn_City", "State": "Txn_State"}), (CARD_PORTFOLIO_SQL, {})]
)
LOAN_ANALYTICS_SQL = _chain_sql(_E["loans"], [(_E["customers"], {})])
KYC_ANALYTICS_SQL = _chain_sql(_E["kyc"], [(_E["customers"], {})])
FRAUD_ANALYTICS_SQL = _chain_sql(
    _E["fraud_events"],
    [(_E["digital_logs"], {}), (DAILY_TRANSACTIONS_SQL, {"City": "Txn_City", "Device_Type": "Txn_Device_Type"})],
)
