"""Readers of landed files and the command-line runner."""

import os
import uuid

from vaultline.__main__ import available, main
from vaultline.sources import bronze, market
from vaultline.sources.raw import read_raw


def _fresh(scratch, name):
    return os.path.join(scratch, f"{name}-{uuid.uuid4().hex[:8]}")


def test_market_documents_from_json(spark, sf_small, scratch):
    raw = read_raw(spark, sf_small, "market_quotes")
    folder = _fresh(scratch, "market-json")
    raw.write.json(folder)
    docs = market.read_market_documents(spark, folder, multiline=False)
    a = market.flatten_market_quotes(docs)
    b = market.flatten_market_quotes(raw)
    assert a.count() == b.count() > 0
    assert a.exceptAll(b).count() == 0 and b.exceptAll(a).count() == 0


def test_fraud_feed_in_both_landed_formats(spark, sf_tiny, scratch):
    raw = read_raw(spark, sf_tiny, "fraud_events")
    as_json, as_text = _fresh(scratch, "fraud-json"), _fresh(scratch, "fraud-csv")
    bronze.write_json_lines(raw, as_json)
    bronze.write_delimited(raw, as_text)
    for fmt, path in (("json", as_json), ("csv", as_text)):
        back = bronze.scan_fraud_events(spark, path, fmt)
        assert back.exceptAll(raw).count() == 0 and raw.exceptAll(back).count() == 0, fmt


def test_command_line_runner(spark, sf_tiny, scratch, capsys):
    names = available()
    assert {"daily_transactions", "daily_batch_run", "silver_kyc"} <= set(names)
    assert main(["--list"]) == 0
    assert "fraud_by_day" in capsys.readouterr().out.split()
    out = _fresh(scratch, "cli")
    assert main(["fraud_by_day", sf_tiny, "--out", out]) == 0
    assert spark.read.parquet(out).count() > 0
