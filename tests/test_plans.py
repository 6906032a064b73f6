"""Physical plans: filters reach the scan, no Python in SQL-only reports."""

from __future__ import annotations

from orderlens.plans import reports
from orderlens.sources.tables import read_tables


def _plan(df) -> str:
    return df._jdf.queryExecution().executedPlan().toString()


def test_date_window_reaches_the_order_scan(spark, sf001):
    plan = _plan(reports.dashboard_kpis_filtered(spark, sf001))
    assert "GreaterThanOrEqual(order_date" in plan
    assert "LessThan(order_date" in plan


def test_category_list_reaches_the_category_scan(spark, sf001):
    plan = _plan(reports.dashboard_kpis_filtered(spark, sf001))
    assert "In(category_name" in plan


def test_reports_stay_in_the_jvm(spark, sf001):
    for run in (reports.dashboard_kpis, reports.shipper_scorecard, reports.inventory_status,
                reports.correlation_matrix, reports.basket_matrix):
        plan = _plan(run(spark, sf001))
        assert "EvalPython" not in plan and "MapInPandas" not in plan


def test_lookups_are_broadcast_and_lines_shuffle_once(spark, sf001):
    plan = _plan(reports.sales_totals(spark, sf001))
    assert plan.count("BroadcastHashJoin") >= 3
    assert plan.count("Exchange hashpartitioning(order_id") <= 2


def test_reports_see_files_added_later(spark, sf0001, tmp_path):
    shippers = spark.read.parquet(f"{sf0001}/shippers.parquet")
    shippers.write.parquet(str(tmp_path / "shippers.parquet"))
    before = read_tables(spark, str(tmp_path)).shippers.count()
    shippers.write.mode("append").parquet(str(tmp_path / "shippers.parquet"))
    assert read_tables(spark, str(tmp_path)).shippers.count() == 2 * before


def test_estimated_order_count_takes_one_scan(spark, sf0001):
    plan = _plan(reports.dashboard_kpis_approx(spark, sf0001))
    assert plan.count("order_details.parquet") == 1
