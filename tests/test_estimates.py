"""Estimated reports stay within their stated error bounds."""

from __future__ import annotations

import duckdb
import pytest
from orderlens.plans import catalog, reports

from .compare import TABLES, duckdb_rows


def _exact(path, name):
    cols, rows = duckdb_rows(path, name)
    return [dict(zip(cols, r)) for r in rows]


def test_kpis_estimate_within_five_percent(spark, sf001):
    exact = _exact(sf001, "dashboard_kpis")[0]
    est = catalog.REPORTS["dashboard_kpis_approx"](spark, sf001).first()
    assert est["net_sales"] == pytest.approx(exact["net_sales"])
    assert est["late_pct"] == pytest.approx(exact["late_pct"])
    assert abs(est["orders_est"] - exact["orders"]) <= 0.05 * exact["orders"]


def _ranks(values, v):
    below = sum(1 for x in values if x < v)
    at_most = sum(1 for x in values if x <= v)
    return below, at_most


def test_scorecard_medians_are_near_middle_ranks(spark, sf001):
    con = duckdb.connect()
    for t in TABLES:
        con.execute(f"CREATE VIEW {t} AS SELECT * FROM read_parquet('{sf001}/{t}.parquet')")
    ships = catalog.REPORTS["order_shipments"](spark, sf001).collect()
    est = catalog.REPORTS["shipper_scorecard_approx"](spark, sf001).collect()
    for row in est:
        mine = [r for r in ships if r["shipper_name"] == row["shipper_name"]]
        for col, field in (("median_delivery_days", "delivery_duration"), ("median_freight", "freight")):
            vals = sorted(float(r[field]) for r in mine if r[field] is not None)
            n = len(vals)
            below, at_most = _ranks(vals, row[col])
            assert row[col] in vals
            assert below - 0.01 * n <= n / 2 <= at_most + 0.01 * n


def _check_frequencies(found, exact, n_orders, n=120):
    """No estimate is too low or more than a thousandth of all orders too high, and no clear winner is absent."""
    names = {r["product_name"] for r in found}
    assert len(names) == len(found) <= n
    for r in found:
        assert exact[r["product_name"]] <= r["orders_est"] <= exact[r["product_name"]] + 0.001 * n_orders
    last = sorted(exact.values(), reverse=True)[: n + 1][n - 1]
    assert {name for name, orders in exact.items() if orders > last + 0.001 * n_orders} <= names
