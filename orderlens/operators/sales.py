"""Sales and profitability reports over order lines.

Every report here is one aggregation: Spark computes partial sums on the
map side, so a category or product holding a large share of the lines is
combined before the shuffle. Totals that a report divides by are scalar
subqueries, not joins.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..functions.columns import count_sum, money_sum, percent, round_half_even
from ..sources.tables import require_columns


def dashboard_kpis(filt: DataFrame) -> DataFrame:
    """One row: net sales, profit, distinct orders and line-weighted late %."""
    require_columns(filt, ["net_sales", "profit", "order_id", "is_late"], "dashboard_kpis input")
    return filt.agg(
        money_sum("net_sales").alias("net_sales"),
        money_sum("profit").alias("profit"),
        F.count_distinct("order_id").alias("orders"),
        (F.avg("is_late") * 100.0).alias("late_pct"),
    )


def dashboard_kpis_approx(filt: DataFrame) -> DataFrame:
    """As :func:`dashboard_kpis` with the order count estimated by a theta sketch, in one pass.

    The sketch keeps 2**14 hashes: counts up to that size are exact, larger
    ones have a relative standard error of about 0.8%.
    """
    require_columns(filt, ["net_sales", "profit", "order_id", "is_late"], "dashboard_kpis input")
    return filt.agg(
        money_sum("net_sales").alias("net_sales"),
        money_sum("profit").alias("profit"),
        F.expr("theta_sketch_estimate(theta_sketch_agg(order_id, 14))").alias("orders_est"),
        (F.avg("is_late") * 100.0).alias("late_pct"),
    )


def sales_totals(wide: DataFrame) -> DataFrame:
    """One row: company net sales, profit, distinct orders and units sold."""
    return wide.agg(
        money_sum("net_sales").alias("net_sales"),
        money_sum("profit").alias("profit"),
        F.count_distinct("order_id").alias("orders"),
        count_sum("quantity").alias("quantity"),
    )


def monthly_trend(df: DataFrame, measures: Sequence[str] = ("net_sales",), by: Sequence[str] = ()) -> DataFrame:
    """Monthly sums of ``measures`` labelled by month end, empty months as 0.

    With ``by``, each group of these columns has its own first and last month.

    The data is grouped by month once; the month spine runs from the first
    to the last month found and is built from the grouped rows, which are
    one per month.
    """
    require_columns(df, ["order_date", *measures, *by], "monthly_trend input")
    dated = df.where(F.col("order_date").isNotNull())
    monthly = dated.groupBy(*by, F.trunc(F.to_date("order_date"), "month").alias("month")).agg(
        *[F.sum(m).alias(m) for m in measures]
    )
    spine = monthly.groupBy(*by).agg(F.min("month").alias("lo"), F.max("month").alias("hi")).select(
        *by, F.explode(F.sequence("lo", "hi", F.expr("interval 1 month"))).alias("month")
    )
    out = spine.join(monthly, [*by, "month"], "left").select(
        *by,
        F.last_day("month").alias("month_end"),
        *[F.coalesce(F.col(m).cast("double"), F.lit(0.0)).alias(m) for m in measures],
    )
    return out.orderBy(*by, "month_end")


def _top(df: DataFrame, key: str, measure: str, n: int | None) -> DataFrame:
    ordered = df.orderBy(F.col(measure).desc_nulls_last(), F.col(key).asc_nulls_last())
    return ordered.limit(n) if n is not None else ordered


def category_performance(df: DataFrame, n: int | None = 10) -> DataFrame:
    """Net sales and profit per category; the ``n`` largest by net sales."""
    grouped = (
        df.where(F.col("category_name").isNotNull())
        .groupBy("category_name")
        .agg(money_sum("net_sales").alias("net_sales"), money_sum("profit").alias("profit"))
    )
    return _top(grouped, "category_name", "net_sales", n)


def category_metrics_long(perf: DataFrame) -> DataFrame:
    """Category performance as (category_name, metric, value) rows."""
    return perf.unpivot("category_name", ["net_sales", "profit"], "metric", "value")


def category_profitability(wide: DataFrame) -> DataFrame:
    """Per category: mean cost and discount, sales, profit, margin and profit share."""
    g = (
        wide.where(F.col("category_name").isNotNull())
        .groupBy("category_name")
        .agg(
            F.avg(F.col("unit_cost").cast("double")).alias("avg_unit_cost"),
            F.avg(F.col("discount").cast("double")).alias("avg_discount"),
            F.coalesce(F.sum("gross_sales"), F.lit(0)).alias("gs"),
            F.coalesce(F.sum("net_sales"), F.lit(0)).alias("ns"),
            F.coalesce(F.sum("profit"), F.lit(0)).alias("gp"),
        )
    )
    total = g.agg(F.sum("gp")).scalar()
    out = g.select(
        "category_name",
        round_half_even("avg_unit_cost", 2).alias("avg_unit_cost"),
        round_half_even("avg_discount", 2).alias("avg_discount"),
        round_half_even("gs", 2).alias("gross_sales"),
        round_half_even("ns", 2).alias("net_sales"),
        round_half_even("gp", 2).alias("gross_profit"),
        round_half_even(percent("gp", "ns"), 2).alias("profit_margin_pct"),
        round_half_even(percent(F.col("gp"), total), 2).alias("profit_share_pct"),
    )
    return out.orderBy(F.col("profit_share_pct").desc_nulls_last(), "category_name")


def top_products_by_profit(filt: DataFrame, n: int = 10) -> DataFrame:
    """Per product name: profit, net sales and distinct orders; the ``n`` most profitable."""
    g = (
        filt.where(F.col("product_name").isNotNull())
        .groupBy("product_name")
        .agg(
            money_sum("profit").alias("profit"),
            money_sum("net_sales").alias("net_sales"),
            F.count_distinct("order_id").alias("orders"),
        )
    )
    return _top(g, "product_name", "profit", n)


def _product_aggregates(wide: DataFrame, with_price: bool = False) -> DataFrame:
    aggs = [
        F.coalesce(F.sum("net_sales"), F.lit(0)).alias("ns"),
        F.coalesce(F.sum("profit"), F.lit(0)).alias("pr"),
        count_sum("quantity").alias("quantity"),
        F.avg(F.col("unit_cost").cast("double")).alias("avg_unit_cost"),
        F.avg(F.col("discount").cast("double")).alias("avg_discount"),
    ]
    if with_price:
        aggs.append(F.avg(F.col("unit_price").cast("double")).alias("avg_unit_price"))
    return wide.where(F.col("product_name").isNotNull()).groupBy("product_name").agg(*aggs)


def top_products_by_sales(wide: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` best-selling product names with margin and share of company profit.

    The company profit is taken over every line, before lines without a
    product name are set aside.
    """
    company_profit = wide.agg(F.coalesce(F.sum("profit"), F.lit(0))).scalar()
    top = _top(_product_aggregates(wide), "product_name", "ns", n)
    out = top.select(
        "product_name",
        round_half_even("ns", 2).alias("net_sales"),
        round_half_even("pr", 2).alias("profit"),
        "quantity",
        round_half_even("avg_unit_cost", 2).alias("avg_unit_cost"),
        round_half_even("avg_discount", 2).alias("avg_discount"),
        round_half_even(percent("pr", "ns"), 2).alias("profit_margin_pct"),
        round_half_even(percent(F.col("pr"), company_profit), 2).alias("profit_share_pct"),
    )
    return out.orderBy(F.col("profit_share_pct").desc_nulls_last(), "product_name")


def loss_making_products(wide: DataFrame) -> DataFrame:
    """Product names whose total profit is negative, worst first."""
    g = _product_aggregates(wide, with_price=True).where(F.col("pr") < 0)
    out = g.select(
        "product_name",
        round_half_even("ns", 2).alias("net_sales"),
        round_half_even("pr", 2).alias("profit"),
        "quantity",
        round_half_even("avg_unit_cost", 2).alias("avg_unit_cost"),
        round_half_even("avg_unit_price", 2).alias("avg_unit_price"),
        round_half_even("avg_discount", 2).alias("avg_discount"),
        round_half_even(percent("pr", "ns"), 2).alias("loss_margin_pct"),
        round_half_even(F.col("avg_unit_price") - F.col("avg_unit_cost"), 2).alias(
            "cost_vs_price_diff"
        ),
    )
    return out.orderBy("profit", "product_name")


def loss_line_counts(wide: DataFrame) -> DataFrame:
    """Counts of each (product name, non-positive line profit) pair, rarest first."""
    return (
        wide.where(F.col("profit").isNotNull() & (F.col("profit") <= 0))
        .groupBy("product_name", "profit")
        .agg(F.count(F.lit(1)).alias("lines"))
        .orderBy("lines", "product_name", "profit")
    )


def worst_loss_lines(wide: DataFrame, n: int = 10) -> DataFrame:
    """The ``n`` lowest-profit lines among those with profit <= 0."""
    cols = ["product_name", "unit_price", "unit_cost", "discount", "quantity", "profit"]
    keys = ["profit", "product_name", "unit_price", "unit_cost", "discount", "quantity"]
    return (
        wide.where(F.col("profit").isNotNull() & (F.col("profit") <= 0))
        .select(*cols)
        .orderBy(*[F.col(k).asc_nulls_last() for k in keys])
        .limit(n)
    )



def discount_ceilings(products: DataFrame, lines: DataFrame) -> DataFrame:
    """Per product: the discount at which a sale at list price makes no profit, and what higher ones have cost.

    ``lines`` are sales lines. Whether a discount is above the ceiling is
    decided on exact decimals.
    """
    price, cost = F.col("unit_price"), F.col("unit_cost")
    margin = F.when((price > 0) & cost.isNotNull(), F.greatest(price - cost, F.lit(0)))
    listed = products.select("product_id", "product_name", price.alias("list_price"), margin.alias("margin"))
    listed = listed.withColumn("discount_ceiling", F.col("margin").cast("double") / F.col("list_price").cast("double"))
    above = (
        lines.select("product_id", "gross_sales", "discount")
        .join(listed.drop("product_name"), "product_id")
        .where(F.col("discount") * F.col("list_price") > F.col("margin"))
        .groupBy("product_id")
        .agg(
            F.count("*").alias("lines_above"),
            F.sum(F.col("gross_sales").cast("double") * (F.col("discount") - F.col("discount_ceiling"))).alias("excess"),
        )
    )
    return listed.join(above, "product_id", "left").select(
        "product_id", "product_name", "discount_ceiling",
        F.coalesce("lines_above", F.lit(0)).cast("bigint").alias("lines_above"),
        F.coalesce("excess", F.lit(0.0)).alias("excess_discount"),
    )
