"""Reports on the hand-made fixture, with values worked out by hand."""

from __future__ import annotations

import datetime as dt

import pytest

from orderlens.operators import filters, model, sales

from .fixture import fixture_tables


@pytest.fixture(scope="module")
def t(spark):
    return fixture_tables(spark)


@pytest.fixture(scope="module")
def wide(t):
    return model.order_lines(t)


def test_row_counts_through_the_filters(wide):
    clean = filters.clean_order_dates(wide)
    assert wide.count() == 10  # the product without a category drops out
    assert clean.count() == 9  # the order without a date drops out
    assert filters.filter_sales(clean).count() == 8  # the order without a carrier drops out


def test_logistics_view(t):
    rows = {r["order_id"]: r for r in model.order_logistics(t).collect()}
    assert rows[2]["delivery_duration"] == 1
    assert rows[2]["employee_name"] is None
    assert [o for o, r in rows.items() if r["is_late"] == 1] == [1]
    assert rows[4]["shipper_name"] is None


def test_dashboard_kpis(wide):
    filt = filters.filter_sales(filters.clean_order_dates(wide))
    r = sales.dashboard_kpis(filt).first()
    assert r["net_sales"] == pytest.approx(275.0)
    assert r["profit"] == pytest.approx(44.0)
    assert r["orders"] == 4
    assert r["late_pct"] == pytest.approx(37.5)


def test_monthly_trend_keeps_empty_month(wide):
    filt = filters.filter_sales(filters.clean_order_dates(wide))
    got = [(r["month_end"], r["net_sales"]) for r in sales.monthly_trend(filt).collect()]
    assert got == [(dt.date(2024, 1, 31), 195.0), (dt.date(2024, 2, 29), 0.0), (dt.date(2024, 3, 31), 80.0)]


def test_losses(wide):
    loss = sales.loss_making_products(wide).collect()
    assert [(r["product_name"], r["profit"]) for r in loss] == [("Nuts", -15.0)]
    worst = [float(r["profit"]) for r in sales.worst_loss_lines(wide, 10).collect()]
    assert worst == [-10.0, -5.0, 0.0]


def test_missing_column_is_named(spark):
    from orderlens.sources.tables import conform

    df = spark.createDataFrame([(1,)], "order_id bigint")
    with pytest.raises(ValueError, match="product_id"):
        conform(df, "order_details")


def test_empty_category_list_selects_nothing(wide):
    clean = filters.clean_order_dates(wide)
    assert filters.filter_sales(clean, categories=[]).count() == 0
    one_day = filters.filter_sales(clean, start="2024-01-31")
    assert [r["order_id"] for r in one_day.collect()] == [2]
    swapped = filters.filter_sales(clean, start="2024-03-31", end="2024-03-01")
    assert sorted({r["order_id"] for r in swapped.collect()}) == [3, 5]
