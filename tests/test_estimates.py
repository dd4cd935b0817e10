"""Queries without an exact statement of their result: sketches are checked
against exact counts within their allowed error, rings against a
union-find over the same edges."""

import math

import pytest

from sqlcheck import duck
from vaultline.operators import sketches
from vaultline.plans import queries as q


@pytest.fixture(params=["sf0.01", "odd"])
def source(request, sf_small, odd_dir):
    return sf_small if request.param == "sf0.01" else odd_dir


def test_distinct_devices_within_five_percent(spark, source):
    got = {r[0]: r[1] for r in q.approx_distinct_devices_per_customer(spark, source).collect()}
    exact = dict(duck(source).execute(sketches.EXACT_DISTINCT_DEVICES_SQL).fetchall())
    assert set(got) == set(exact)
    for k, d in exact.items():
        assert abs(got[k] - d) <= max(1, 0.05 * d), (k, got[k], d)
        if d == 0:
            assert got[k] == 0


def test_daily_active_customers_within_two_percent(spark, source):
    got = {r[0]: r[1] for r in q.approx_daily_active_customers(spark, source).collect()}
    exact = dict(duck(source).execute(sketches.EXACT_DAILY_ACTIVE_CUSTOMERS_SQL).fetchall())
    assert set(got) == set(exact)
    for k, d in exact.items():
        assert abs(got[k] - d) <= max(1, 0.02 * d), (k, got[k], d)


def test_score_quantiles_within_rank_tolerance(spark, source):
    got = {r[0]: (r[1], r[2], r[3]) for r in q.approx_fraud_score_quantiles(spark, source).collect()}
    scores = dict(duck(source).execute(sketches.DAILY_SCORES_SQL).fetchall())
    assert set(got) == set(scores)
    for day, ordered in scores.items():
        n = len(ordered)
        events, p50, p95 = got[day]
        assert events == n
        for quantile, value in ((0.5, p50), (0.95, p95)):
            target, tol = math.ceil(quantile * n), math.ceil(0.01 * n)
            ranks = [i + 1 for i, x in enumerate(ordered) if x == value]
            assert any(abs(r - target) <= tol for r in ranks), (day, quantile, value)


def _rings_by_union_find(edges):
    parent = {}

    def find(x):
        while parent.setdefault(x, x) != x:
            parent[x] = parent[parent[x]]
            x = parent[x]
        return x

    by_device = {}
    for c, d in edges:
        by_device.setdefault(d, []).append(c)
        find(c)
    for cs in by_device.values():
        for c in cs[1:]:
            a, b = find(cs[0]), find(c)
            if a != b:
                parent[max(a, b)] = min(a, b)
    comps = {}
    for c in list(parent):
        comps.setdefault(find(c), set()).add(c)
    out = {}
    for members in comps.values():
        if len(members) >= 2:
            shared = sum(1 for cs in by_device.values() if len(cs) >= 2 and cs[0] in members)
            for m in members:
                out[m] = (min(members), len(members), shared)
    return out


def test_fraud_rings_match_union_find(spark, source):
    edges = duck(source).execute(
        "SELECT DISTINCT customer_id, device_id FROM fraud_events "
        "WHERE customer_id IS NOT NULL AND device_id IS NOT NULL"
    ).fetchall()
    got = {r[0]: (r[1], r[2], r[3]) for r in q.fraud_rings(spark, source).collect()}
    assert got == _rings_by_union_find(edges)


def test_fraud_rings_on_a_chain(spark):
    # a long chain c0-d0-c1-d1-...: one ring whose id is the smallest member
    from vaultline.operators.graph import fraud_rings
    rows = [(f"C{i:03d}", f"D{i:03d}") for i in range(40)] + [(f"C{i + 1:03d}", f"D{i:03d}") for i in range(40)]
    rows += [("LONER", "D999"), (None, "D000"), ("C000", None)]
    df = spark.createDataFrame(rows, "customer_id string, device_id string")
    got = {r[0]: (r[1], r[2], r[3]) for r in fraud_rings(df).collect()}
    assert len(got) == 41
    assert set(got.values()) == {("C000", 41, 40)}
