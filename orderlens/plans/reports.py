"""Ready-to-run reports: each takes a session and the folder of base tables.

These are the entry points a scheduler or notebook calls. Each reads the
base tables under ``path``, builds the part of the reporting model it
needs and returns the report as a lazy DataFrame. Parameters default to
the dashboard's and the notebook's settings.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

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
from ..session import checkpoint
from ..sources.tables import Tables, read_tables

# Half year, category list and carriers of the dashboard's example filter.
WINDOW_START = "2024-06-30"
WINDOW_END = "2024-01-01"
WINDOW_CATEGORIES = ("Drinks", "Table Sauces", "Fish & Shellfish")


def wide_lines(t: Tables, customer: bool = False) -> DataFrame:
    return model.order_lines(t, customer=customer)


def clean_lines(t: Tables, customer: bool = False) -> DataFrame:
    return filters.clean_order_dates(wide_lines(t, customer))


def filtered_lines(t: Tables, customer: bool = False) -> DataFrame:
    return filters.filter_sales(clean_lines(t, customer))


def window_lines(t: Tables, customer: bool = False) -> DataFrame:
    return filters.filter_sales(
        clean_lines(t, customer), WINDOW_START, WINDOW_END, categories=list(WINDOW_CATEGORIES)
    )


# Reporting model -----------------------------------------------------------


def sales_lines(spark: SparkSession, path: str) -> DataFrame:
    return model.sales_lines(read_tables(spark, path))


def order_logistics(spark: SparkSession, path: str) -> DataFrame:
    return model.order_logistics(read_tables(spark, path))


def product_inventory(spark: SparkSession, path: str) -> DataFrame:
    return model.product_inventory(read_tables(spark, path))


def customer_dim(spark: SparkSession, path: str) -> DataFrame:
    return model.customer_dim(read_tables(spark, path))


def wide_table(spark: SparkSession, path: str) -> DataFrame:
    return model.order_lines(read_tables(spark, path))


# Filters -------------------------------------------------------------------


def clean_order_dates(spark: SparkSession, path: str) -> DataFrame:
    return clean_lines(read_tables(spark, path), customer=True)


def date_bounds(spark: SparkSession, path: str) -> DataFrame:
    return filters.date_bounds(clean_lines(read_tables(spark, path)))


def distinct_categories(spark: SparkSession, path: str) -> DataFrame:
    return filters.distinct_values(clean_lines(read_tables(spark, path)), "category_name")


def distinct_shippers(spark: SparkSession, path: str) -> DataFrame:
    return filters.distinct_values(clean_lines(read_tables(spark, path)), "shipper_name")


def filter_sales(spark: SparkSession, path: str) -> DataFrame:
    return filtered_lines(read_tables(spark, path), customer=True)


def filter_sales_window(spark: SparkSession, path: str) -> DataFrame:
    return window_lines(read_tables(spark, path), customer=True)


def preview_rows(spark: SparkSession, path: str) -> DataFrame:
    return filters.preview_rows(filtered_lines(read_tables(spark, path), customer=True), 200)


# Sales ---------------------------------------------------------------------


def dashboard_kpis(spark: SparkSession, path: str) -> DataFrame:
    return sales.dashboard_kpis(filtered_lines(read_tables(spark, path)))


def dashboard_kpis_filtered(spark: SparkSession, path: str) -> DataFrame:
    return sales.dashboard_kpis(window_lines(read_tables(spark, path)))


def dashboard_kpis_approx(spark: SparkSession, path: str) -> DataFrame:
    return sales.dashboard_kpis_approx(filtered_lines(read_tables(spark, path)))


def sales_totals(spark: SparkSession, path: str) -> DataFrame:
    return sales.sales_totals(wide_lines(read_tables(spark, path)))


def monthly_trend(spark: SparkSession, path: str) -> DataFrame:
    return sales.monthly_trend(filtered_lines(read_tables(spark, path)))


def monthly_sales_profit_trend(spark: SparkSession, path: str) -> DataFrame:
    return sales.monthly_trend(clean_lines(read_tables(spark, path)), ("net_sales", "profit"))


def category_performance(spark: SparkSession, path: str) -> DataFrame:
    return sales.category_performance(filtered_lines(read_tables(spark, path)), 10)


def category_performance_all(spark: SparkSession, path: str) -> DataFrame:
    return sales.category_performance(wide_lines(read_tables(spark, path)), 10)


def category_metrics_long(spark: SparkSession, path: str) -> DataFrame:
    return sales.category_metrics_long(category_performance_all(spark, path))


def category_profitability(spark: SparkSession, path: str) -> DataFrame:
    return sales.category_profitability(wide_lines(read_tables(spark, path)))


def top_products_by_profit(spark: SparkSession, path: str) -> DataFrame:
    return sales.top_products_by_profit(filtered_lines(read_tables(spark, path)), 10)


def top_products_by_sales(spark: SparkSession, path: str) -> DataFrame:
    return sales.top_products_by_sales(wide_lines(read_tables(spark, path)), 10)


def loss_making_products(spark: SparkSession, path: str) -> DataFrame:
    return sales.loss_making_products(wide_lines(read_tables(spark, path)))


def loss_line_counts(spark: SparkSession, path: str) -> DataFrame:
    return sales.loss_line_counts(wide_lines(read_tables(spark, path)))


def worst_loss_lines(spark: SparkSession, path: str) -> DataFrame:
    return sales.worst_loss_lines(wide_lines(read_tables(spark, path)), 10)


# Logistics -----------------------------------------------------------------


def shipper_late_rate(spark: SparkSession, path: str) -> DataFrame:
    return logistics.shipper_late_rate(filtered_lines(read_tables(spark, path)))


def shipper_late_rate_all(spark: SparkSession, path: str) -> DataFrame:
    return logistics.shipper_late_rate(wide_lines(read_tables(spark, path)))


def order_shipments(spark: SparkSession, path: str) -> DataFrame:
    return logistics.order_shipments(wide_lines(read_tables(spark, path)))


def late_order_shipments(spark: SparkSession, path: str) -> DataFrame:
    return logistics.order_shipments(wide_lines(read_tables(spark, path)), late_only=True)


def shipper_scorecard(spark: SparkSession, path: str) -> DataFrame:
    return logistics.shipper_scorecard(order_shipments(spark, path))


def shipper_scorecard_approx(spark: SparkSession, path: str) -> DataFrame:
    return logistics.shipper_scorecard(order_shipments(spark, path), exact=False)


def late_shipments_by_country(spark: SparkSession, path: str) -> DataFrame:
    return logistics.late_shipments_by_country(late_order_shipments(spark, path))


# Inventory -----------------------------------------------------------------


def inventory_status(spark: SparkSession, path: str) -> DataFrame:
    return inventory.inventory_status(clean_lines(read_tables(spark, path)))


def inventory_kpis(spark: SparkSession, path: str) -> DataFrame:
    return inventory.inventory_kpis(inventory_status(spark, path))


def category_stock_value(spark: SparkSession, path: str) -> DataFrame:
    return inventory.category_stock_value(inventory_status(spark, path), 10)


def category_stock_share(spark: SparkSession, path: str) -> DataFrame:
    return inventory.category_stock_share(inventory_status(spark, path))


def critical_stock(spark: SparkSession, path: str) -> DataFrame:
    return inventory.critical_stock(inventory_status(spark, path), 20)


def critical_stock_all(spark: SparkSession, path: str) -> DataFrame:
    return inventory.critical_stock(inventory_status(spark, path), None)


# Profiling -----------------------------------------------------------------


def null_counts(spark: SparkSession, path: str) -> DataFrame:
    return profiling.null_counts(model.order_lines(read_tables(spark, path)))


def describe_columns(spark: SparkSession, path: str) -> DataFrame:
    return profiling.describe_columns(wide_lines(read_tables(spark, path)))


def describe_columns_approx(spark: SparkSession, path: str) -> DataFrame:
    return profiling.describe_columns(wide_lines(read_tables(spark, path)), exact=False)


def histograms(spark: SparkSession, path: str) -> DataFrame:
    return profiling.histograms(wide_lines(read_tables(spark, path)))


def boxplot_stats(spark: SparkSession, path: str) -> DataFrame:
    return profiling.boxplot_stats(wide_lines(read_tables(spark, path)))


def boxplot_outliers(spark: SparkSession, path: str) -> DataFrame:
    return profiling.boxplot_outliers(wide_lines(read_tables(spark, path)))


def correlation_matrix(spark: SparkSession, path: str) -> DataFrame:
    return profiling.correlation_matrix(filtered_lines(read_tables(spark, path)))


def correlation_matrix_all(spark: SparkSession, path: str) -> DataFrame:
    return profiling.correlation_matrix(wide_lines(read_tables(spark, path)))


def correlation_long(spark: SparkSession, path: str) -> DataFrame:
    return profiling.correlation_long(correlation_matrix(spark, path))


# Segmentation --------------------------------------------------------------


def _rfm(t: Tables) -> DataFrame:
    return segmentation.rfm_table(clean_lines(t))


def rfm_table(spark: SparkSession, path: str) -> DataFrame:
    return _rfm(read_tables(spark, path))


def rfm_features(spark: SparkSession, path: str) -> DataFrame:
    return segmentation.rfm_features(rfm_table(spark, path))


def kmeans_clusters(spark: SparkSession, path: str) -> DataFrame:
    return segmentation.kmeans_clusters(rfm_features(spark, path), k=4, n_init=10, seed=42)


def kmeans_assign_centers(spark: SparkSession, path: str) -> DataFrame:
    return segmentation.assign_clusters(rfm_features(spark, path), segmentation.FIXED_CENTERS)


def kmeans_fixed_start(spark: SparkSession, path: str) -> DataFrame:
    return segmentation.kmeans_fixed_start(rfm_features(spark, path).cache())


def elbow_curve(spark: SparkSession, path: str) -> DataFrame:
    return segmentation.elbow_curve(rfm_features(spark, path))


def _assigned_profile(spark: SparkSession, path: str):
    rfm = rfm_table(spark, path).cache()
    features = segmentation.rfm_features(rfm)
    clusters = segmentation.assign_clusters(features, segmentation.FIXED_CENTERS)
    profile = segmentation.cluster_profile(clusters, rfm)
    return clusters, profile


def cluster_profile(spark: SparkSession, path: str) -> DataFrame:
    return _assigned_profile(spark, path)[1]


def label_segments(spark: SparkSession, path: str) -> DataFrame:
    clusters, profile = _assigned_profile(spark, path)
    return segmentation.label_segments(clusters, segmentation.segment_labels(profile))


def labelled_cluster_profile(spark: SparkSession, path: str) -> DataFrame:
    _, profile = _assigned_profile(spark, path)
    return segmentation.labelled_profile(profile, segmentation.segment_labels(profile))


def segment_counts(spark: SparkSession, path: str) -> DataFrame:
    return segmentation.segment_counts(label_segments(spark, path))


def customer_segmentation(spark: SparkSession, path: str) -> DataFrame:
    return segmentation.customer_segmentation(clean_lines(read_tables(spark, path)))


# Market basket -------------------------------------------------------------

TOP_PRODUCTS = 120
DASHBOARD_SUPPORT = 0.01
DASHBOARD_MAX_LEN = 2
NOTEBOOK_SUPPORT = 0.002


def lines_by_order(t: Tables) -> DataFrame:
    """The wide lines, dealt by order into tasks of bounded size."""
    return model.order_lines(t, customer=False, tasks=model.tasks_by_order(t))


def basket_items(spark: SparkSession, path: str) -> DataFrame:
    return basket.basket_items(filters.clean_order_dates(lines_by_order(read_tables(spark, path))))


def product_frequency(spark: SparkSession, path: str) -> DataFrame:
    return basket.product_frequency(basket_items(spark, path), TOP_PRODUCTS)


def product_frequency_approx(spark: SparkSession, path: str) -> DataFrame:
    return basket.product_frequency_estimate(basket_items(spark, path), TOP_PRODUCTS)


def _top_names(items: DataFrame) -> list[str]:
    return basket.selected_names(basket.product_frequency(items, TOP_PRODUCTS))


def basket_matrix(spark: SparkSession, path: str) -> DataFrame:
    items = basket_items(spark, path)
    return basket.basket_matrix(items, _top_names(items))


def baskets(spark: SparkSession, path: str) -> DataFrame:
    items = basket_items(spark, path)
    return basket.baskets(items, _top_names(items))


def frequent_itemsets(spark: SparkSession, path: str) -> DataFrame:
    return basket.frequent_itemsets(baskets(spark, path), DASHBOARD_SUPPORT, DASHBOARD_MAX_LEN)


def frequent_itemsets_uncapped(spark: SparkSession, path: str) -> DataFrame:
    items = basket.basket_items(lines_by_order(read_tables(spark, path)))
    return basket.frequent_itemsets(basket.baskets(items), NOTEBOOK_SUPPORT, None)


def association_rules(spark: SparkSession, path: str) -> DataFrame:
    return basket.association_rules(frequent_itemsets(spark, path), 1.0)


def top_rules(spark: SparkSession, path: str) -> DataFrame:
    return basket.top_rules(association_rules(spark, path), 10)


def top_rules_text(spark: SparkSession, path: str) -> DataFrame:
    return basket.top_rules(association_rules(spark, path), 15, as_text=True)


def market_basket_rules(spark: SparkSession, path: str) -> DataFrame:
    return basket.association_rules(frequent_itemsets_uncapped(spark, path), 1.0)


def cross_sell_recommendations(spark: SparkSession, path: str) -> DataFrame:
    """Suggestions for every order from the notebook's rules."""
    sets = checkpoint(basket.baskets(basket.basket_items(lines_by_order(read_tables(spark, path)))))
    rules = basket.association_rules(basket.frequent_itemsets(sets, NOTEBOOK_SUPPORT, None), 1.0)
    return basket.cross_sell(sets, checkpoint(rules))


# Stock ---------------------------------------------------------------------


def replenishment_priorities(spark: SparkSession, path: str) -> DataFrame:
    return inventory.replenishment_priorities(read_tables(spark, path))


# Splits of the headline reports ----------------------------------------------


def monthly_trend_by_category(spark: SparkSession, path: str) -> DataFrame:
    return sales.monthly_trend(filtered_lines(read_tables(spark, path)), by=["category_name"])


def late_rate_by_destination(spark: SparkSession, path: str) -> DataFrame:
    return logistics.late_rate_by_destination(wide_lines(read_tables(spark, path)))


# Customers to win back, and discounts ------------------------------------------


def customer_inactivity(spark: SparkSession, path: str) -> DataFrame:
    return segmentation.customer_inactivity(clean_lines(read_tables(spark, path)))


def discount_ceilings(spark: SparkSession, path: str) -> DataFrame:
    t = read_tables(spark, path)
    return sales.discount_ceilings(t.products, model.sales_lines(t))
