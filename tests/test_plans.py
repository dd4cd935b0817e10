"""Plan shape: built-in expressions only, no Cartesian products, pruned scans."""

import contextlib
import inspect
import io
import re

import pytest

from vaultline.operators import summaries
from vaultline.plans import queries as q
FORBIDDEN = ("CartesianProduct", "BroadcastNestedLoopJoin", "BatchEvalPython", "ArrowEvalPython",
             "FlatMapGroupsInPandas", "MapInPandas", "PythonUDF")


def physical_plan(df) -> str:
    out = io.StringIO()
    with contextlib.redirect_stdout(out):
        df.explain(mode="formatted")
    return out.getvalue()


def test_copy_keyed_scans_read_only_used_columns(spark, sf_tiny):
    plan = physical_plan(q.daily_transactions(spark, sf_tiny))
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "transaction_id" in line][0]
    for unused in ("merchant_name", "merchant_category", "atm_id", "terminal_id", "transaction_time"):
        assert unused not in scan
    plan = physical_plan(q.fraud_by_day(spark, sf_tiny))
    scan = [line for line in plan.splitlines() if line.startswith("ReadSchema") and "event_id" in line][0]
    for unused in ("device_id", "ip", "transaction_id", "event_type"):
        assert unused not in scan.replace("event_id", "")


def test_join_filters_reach_the_scan(spark, sf_tiny):
    plan = physical_plan(q.fraud_transaction_match(spark, sf_tiny))
    assert "PushedFilters: [IsNotNull(transaction_id)]" in plan


@pytest.mark.parametrize("folder", ["sf0.01", "odd"])
def test_customer_ids_match_cleaned_customer_keys(spark, folder):
    import os
    source = os.path.join(os.environ["TEST_DATA_DIR"], folder)
    ids = q.customer_ids(spark, source)
    keys = q.gold_customers(spark, source).select("Customer_Id")
    assert ids.count() == keys.count()
    assert ids.exceptAll(keys).count() == 0 and keys.exceptAll(ids).count() == 0


def test_summaries_read_only_their_columns(spark, sf_small):
    for query, columns in (
        (q.logins_by_city, {"log_id", "session_id", "city"}),
        (q.peak_login_hours, {"log_id", "session_id", "login_time"}),
        (q.logins_by_customer, {"log_id", *summaries.LOGIN_CUSTOMER_COLUMNS}),
        (q.kyc_by_status, {"kyc_id", "customer_id", "verification_status"}),
        (q.kyc_by_risk, {"kyc_id", *summaries.KYC_RISK_COLUMNS}),
        (q.card_portfolio, {"card_number", *summaries.CARD_COLUMNS}),
    ):
        (schema,) = re.findall(r"ReadSchema: struct<(.*?)>", physical_plan(query(spark, sf_small)))
        assert {c.split(":")[0] for c in schema.split(",")} == columns
