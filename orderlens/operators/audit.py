"""What becomes of every order line: reported, or set aside for a reason."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import count_sum, money_sum
from ..sources.tables import Tables
from . import model

OUTCOMES = ("unknown_order", "unknown_product", "unknown_category", "no_order_date", "unknown_shipper", "reported")
LINE_COLUMNS = ("order_id", "product_id", "unit_price", "quantity", "discount")


def line_outcomes(t: Tables) -> DataFrame:
    """Every order line with the first outcome of :data:`OUTCOMES` that fits it.

    A reported line is one that the dashboard's reports count.
    """
    shippers = t.shippers.select(F.col("shipper_id").alias("ship_via"), F.lit(True).alias("_shipper"))
    orders = t.order_headers.select("order_id", "ship_via", F.col("order_date").isNotNull().alias("_dated"))
    orders = orders.join(shippers, "ship_via", "left").select("order_id", "_dated", "_shipper")
    categories = t.categories.select("category_id", F.lit(True).alias("_category"))
    products = t.products.select("product_id", "category_id", F.lit(True).alias("_product"))
    products = products.join(categories, "category_id", "left").drop("category_id")
    lines = t.order_details.select(*LINE_COLUMNS).join(products, "product_id", "left")
    lines = model.join_orders(lines, orders, "left", model.tasks_by_order(t))
    outcome = (
        F.when(F.col("_dated").isNull(), "unknown_order")
        .when(F.col("_product").isNull(), "unknown_product")
        .when(F.col("_category").isNull(), "unknown_category")
        .when(~F.col("_dated"), "no_order_date")
        .when(F.col("_shipper").isNull(), "unknown_shipper")
        .otherwise("reported")
    )
    return lines.select(*LINE_COLUMNS, outcome.alias("outcome"))


def audit_lines(outcomes: DataFrame) -> DataFrame:
    """Lines, orders and net sales per outcome, and how much of that repeats an equal line.

    Always one row per outcome. Equal lines are counted within their order,
    after which each order is one row per outcome.
    """
    net = model.net_sales(F.col("unit_price"), F.col("quantity"), F.col("discount"))
    equal = outcomes.groupBy(*LINE_COLUMNS, "outcome").agg(F.count("*").alias("n"), F.first(net).alias("net"))
    more = F.col("n") - 1
    per_order = equal.groupBy("order_id", "outcome").agg(
        F.sum("n").alias("lines"),
        F.sum(F.col("net") * F.col("n")).alias("net_sales"),
        F.sum(more).alias("repeated_lines"),
        F.sum(F.col("net") * more).alias("repeated_net_sales"),
    )
    found = per_order.groupBy("outcome").agg(
        F.sum("lines").alias("lines"), F.count("*").alias("orders"),
        *[F.sum(c).alias(c) for c in ("net_sales", "repeated_lines", "repeated_net_sales")],
    )
    every = outcomes.sparkSession.createDataFrame([(o,) for o in OUTCOMES], "outcome string")
    return every.join(found, "outcome", "left").groupBy("outcome").agg(
        count_sum("lines").alias("lines"), count_sum("orders").alias("orders"), money_sum("net_sales").alias("net_sales"),
        count_sum("repeated_lines").alias("repeated_lines"), money_sum("repeated_net_sales").alias("repeated_net_sales"),
    )
