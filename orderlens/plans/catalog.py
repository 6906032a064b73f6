"""Every runnable report by name, for command-line use and tests."""

from __future__ import annotations

from . import jobs as j
from . import runs
from . import reports as r

REPORTS = {
    "sales_lines": r.sales_lines,
    "order_logistics": r.order_logistics,
    "product_inventory": r.product_inventory,
    "customer_dim": r.customer_dim,
    "build_wide_table": j.build_wide_table_run,
    "clean_order_dates": r.clean_order_dates,
    "date_bounds": r.date_bounds,
    "distinct_categories": r.distinct_categories,
    "distinct_shippers": r.distinct_shippers,
    "filter_sales": r.filter_sales,
    "filter_sales_window": r.filter_sales_window,
    "preview_rows": r.preview_rows,
    "dashboard_kpis": r.dashboard_kpis,
    "dashboard_kpis_filtered": r.dashboard_kpis_filtered,
    "dashboard_kpis_approx": r.dashboard_kpis_approx,
    "sales_totals": r.sales_totals,
    "monthly_trend": r.monthly_trend,
    "monthly_sales_profit_trend": r.monthly_sales_profit_trend,
    "category_performance": r.category_performance,
    "category_performance_all": r.category_performance_all,
    "category_metrics_long": r.category_metrics_long,
    "category_profitability": r.category_profitability,
    "top_products_by_profit": r.top_products_by_profit,
    "top_products_by_sales": r.top_products_by_sales,
    "loss_making_products": r.loss_making_products,
    "loss_line_counts": r.loss_line_counts,
    "worst_loss_lines": r.worst_loss_lines,
    "shipper_late_rate": r.shipper_late_rate,
    "shipper_late_rate_all": r.shipper_late_rate_all,
    "order_shipments": r.order_shipments,
    "late_order_shipments": r.late_order_shipments,
    "shipper_scorecard": r.shipper_scorecard,
    "shipper_scorecard_approx": r.shipper_scorecard_approx,
    "late_shipments_by_country": r.late_shipments_by_country,
    "inventory_status": r.inventory_status,
    "inventory_kpis": r.inventory_kpis,
    "category_stock_value": r.category_stock_value,
    "category_stock_share": r.category_stock_share,
    "critical_stock": r.critical_stock,
    "critical_stock_all": r.critical_stock_all,
    "null_counts": r.null_counts,
    "describe_columns": r.describe_columns,
    "describe_columns_approx": r.describe_columns_approx,
    "histograms": r.histograms,
    "boxplot_stats": r.boxplot_stats,
    "boxplot_outliers": r.boxplot_outliers,
    "correlation_matrix": r.correlation_matrix,
    "correlation_matrix_all": r.correlation_matrix_all,
    "correlation_long": r.correlation_long,
    "rfm_table": r.rfm_table,
    "rfm_features": r.rfm_features,
    "kmeans_clusters": r.kmeans_clusters,
    "kmeans_assign_centers": r.kmeans_assign_centers,
    "kmeans_fixed_start": r.kmeans_fixed_start,
    "elbow_curve": r.elbow_curve,
    "cluster_profile": r.cluster_profile,
    "label_segments": r.label_segments,
    "labelled_cluster_profile": r.labelled_cluster_profile,
    "segment_counts": r.segment_counts,
    "customer_segmentation": r.customer_segmentation,
    "basket_items": r.basket_items,
    "product_frequency": r.product_frequency,
    "product_frequency_approx": r.product_frequency_approx,
    "basket_matrix": r.basket_matrix,
    "baskets": r.baskets,
    "frequent_itemsets": r.frequent_itemsets,
    "frequent_itemsets_uncapped": r.frequent_itemsets_uncapped,
    "association_rules": r.association_rules,
    "top_rules": r.top_rules,
    "top_rules_text": r.top_rules_text,
    "market_basket_rules": r.market_basket_rules,
    "cross_sell_recommendations": r.cross_sell_recommendations,
    "replenishment_priorities": r.replenishment_priorities,
    "monthly_trend_by_category": r.monthly_trend_by_category,
    "late_rate_by_destination": r.late_rate_by_destination,
    "customer_inactivity": r.customer_inactivity,
    "discount_ceilings": r.discount_ceilings,
    "order_line_audit": j.order_line_audit_run,
    "shipment_feed_latest": j.shipment_feed_latest,
    "apply_shipment_updates": j.apply_shipment_updates_run,
    "export_wide_csv": j.export_wide_csv_run,
    "streaming_monthly_net_sales": j.streaming_monthly_net_sales,
    "streaming_shipper_late_rate": j.streaming_shipper_late_rate,
    "streaming_dashboard_kpis": j.streaming_dashboard_kpis,
    "streaming_shipment_upsert": j.streaming_shipment_upsert,
    "dashboard_refresh": runs.run_dashboard,
    "notebook_report_run": runs.run_notebook,
}
