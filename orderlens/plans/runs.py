"""The dashboard's and the notebook's whole runs as batch jobs.

Each run builds the shared order-line table once, persists it (every
report reads it), computes its reports and writes each one as Parquet
below an output folder. It returns one row per report with the report's
row count, read back from what was written.
"""

from __future__ import annotations

from collections.abc import Callable
from functools import cache

from pyspark import StorageLevel
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from ..operators import (
    basket,
    filters,
    inventory,
    logistics,
    model,
    profiling,
    sales,
    segmentation,
)
from ..session import checkpoint, new_job_folder
from ..sources.tables import read_tables
from ..sources.writer import export_csv, read_csv_export, write_table

Report = Callable[[], DataFrame]


def _write_all(spark: SparkSession, out: str, reports: dict[str, Report]) -> DataFrame:
    counts = []
    for name, build in reports.items():
        path = write_table(build(), f"{out}/{name}")
        counts.append((name, spark.read.parquet(path).count()))
    return spark.createDataFrame(counts, "report string, rows bigint")


def _segment_reports(clean: DataFrame, n_init: int = 10) -> dict[str, Report]:
    """Customers with their segments, the size of each segment and its mean figures.

    The customers are clustered once; the other two reports read the result.
    """

    @cache
    def customers() -> DataFrame:
        return checkpoint(segmentation.customer_segmentation(clean, n_init=n_init))

    def profile() -> DataFrame:
        named = customers().withColumnRenamed("segment", "cluster")
        return segmentation.cluster_profile(
            named.select("customer_id", "cluster"), named.drop("cluster")
        ).withColumnRenamed("cluster", "segment")

    return {
        "customer_segments": customers,
        "segment_counts": lambda: segmentation.segment_counts(customers()),
        "segment_profile": profile,
    }


def dashboard_refresh(
    spark: SparkSession,
    path: str,
    out: str,
    start=None,
    end=None,
    categories=None,
    shippers=None,
    top_n: int = 10,
    basket_products: int = 120,
    min_support: float = 0.01,
    max_len: int = 2,
    min_lift: float = 1.0,
) -> DataFrame:
    """Load, clean, filter, then write every dashboard report below ``out``."""
    t = read_tables(spark, path)
    clean = filters.clean_order_dates(model.order_lines(t, customer=False)).persist(
        StorageLevel.MEMORY_AND_DISK
    )
    filt = filters.filter_sales(clean, start, end, categories, shippers)
    inv = inventory.inventory_status(clean)
    items = basket.basket_items(clean)

    def rules() -> DataFrame:
        names = basket.selected_names(basket.product_frequency(items, basket_products))
        sets = basket.frequent_itemsets(basket.baskets(items, names), min_support, max_len)
        return basket.top_rules(basket.association_rules(sets, min_lift), 15, as_text=True)

    reports: dict[str, Report] = {
        "date_bounds": lambda: filters.date_bounds(clean),
        "kpis": lambda: sales.dashboard_kpis(filt),
        "monthly_trend": lambda: sales.monthly_trend(filt),
        "category_performance": lambda: sales.category_performance(filt, 10),
        "shipper_late_rate": lambda: logistics.shipper_late_rate(filt),
        "correlation": lambda: profiling.correlation_long(profiling.correlation_matrix(filt)),
        "top_products_by_profit": lambda: sales.top_products_by_profit(filt, top_n),
        "inventory_status": lambda: inv,
        "inventory_kpis": lambda: inventory.inventory_kpis(inv),
        "category_stock_value": lambda: inventory.category_stock_value(inv, 10),
        "critical_stock": lambda: inventory.critical_stock(inv, 20),
        **_segment_reports(clean),
        "preview": lambda: filters.preview_rows(filt, 200),
        "top_rules": rules,
    }
    try:
        return _write_all(spark, out, reports)
    finally:
        clean.unpersist()


def notebook_report_run(
    spark: SparkSession,
    path: str,
    out: str,
    min_support: float = 0.002,
    n_init: int = 10,
) -> DataFrame:
    """The notebook's analysis: profile, reports, segments, rules and the CSV export."""
    t = read_tables(spark, path)
    wide = model.order_lines(t).persist(StorageLevel.MEMORY_AND_DISK)
    clean = filters.clean_order_dates(wide)
    inv = inventory.inventory_status(clean)
    ships = logistics.order_shipments(wide)
    late = logistics.order_shipments(wide, late_only=True)

    def elbow() -> DataFrame:
        rfm = segmentation.rfm_table(clean)
        return segmentation.elbow_curve(segmentation.rfm_features(rfm), n_init=n_init)

    def rules() -> DataFrame:
        sets = basket.frequent_itemsets(
            basket.baskets(basket.basket_items(wide)), min_support, None
        )
        return basket.association_rules(sets, 1.0)

    reports: dict[str, Report] = {
        "null_counts": lambda: profiling.null_counts(wide),
        "describe": lambda: profiling.describe_columns(wide),
        "histograms": lambda: profiling.histograms(wide),
        "boxplots": lambda: profiling.boxplot_stats(wide),
        "sales_totals": lambda: sales.sales_totals(wide),
        "monthly_sales_profit": lambda: sales.monthly_trend(clean, ("net_sales", "profit")),
        "category_profitability": lambda: sales.category_profitability(wide),
        "category_metrics": lambda: sales.category_metrics_long(sales.category_performance(wide, 10)),
        "top_products_by_sales": lambda: sales.top_products_by_sales(wide, 10),
        "loss_making_products": lambda: sales.loss_making_products(wide),
        "loss_line_counts": lambda: sales.loss_line_counts(wide),
        "worst_loss_lines": lambda: sales.worst_loss_lines(wide, 10),
        "shipper_late_rate": lambda: logistics.shipper_late_rate(wide),
        "shipper_scorecard": lambda: logistics.shipper_scorecard(ships),
        "late_shipments_by_country": lambda: logistics.late_shipments_by_country(late),
        "category_stock_share": lambda: inventory.category_stock_share(inv),
        "critical_stock": lambda: inventory.critical_stock(inv, None),
        "correlation": lambda: profiling.correlation_matrix(wide),
        "elbow": elbow,
        **_segment_reports(clean, n_init),
        "rules": rules,
    }
    try:
        summary = _write_all(spark, out, reports)
        export_csv(wide, f"{out}/wide_csv")
        exported = read_csv_export(spark, f"{out}/wide_csv", wide.schema).count()
        return summary.unionByName(
            spark.createDataFrame([("wide_csv", exported)], "report string, rows bigint")
        ).orderBy(F.col("report"))
    finally:
        wide.unpersist()


def run_dashboard(spark: SparkSession, path: str) -> DataFrame:
    return dashboard_refresh(spark, path, new_job_folder(spark, "dashboard"))


def run_notebook(spark: SparkSession, path: str) -> DataFrame:
    return notebook_report_run(spark, path, new_job_folder(spark, "notebook"))
