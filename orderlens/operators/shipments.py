"""The shipment change feed: latest state per order and merging it into orders.

A feed row changes one order: ``shipped`` and ``carrier_changed`` set the
shipped date and carrier, ``freight_adjusted`` sets freight and
``shipment_cancelled`` withdraws the shipment. A NULL field means the row
does not touch that field. Rows repeating a ``change_seq`` are re-deliveries
of one change. Updates are ordered by (changed_at, change_seq), never by
arrival, so the result depends only on the set of distinct updates.

Everything is one aggregation per order. ``max_by`` over (changed_at,
change_seq) is insensitive to repeated rows, so re-deliveries need no
separate de-duplication, and partial aggregation means an order with many
updates is combined before the shuffle.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

FIELDS = ("shipped_date", "ship_via", "freight")
HEADER_COLUMNS = (
    "order_id", "customer_id", "employee_id", "order_date", "required_date", "shipped_date",
    "ship_via", "freight", "ship_city", "ship_country",
)


def _order_key() -> Column:
    return F.struct("changed_at", "change_seq")


def _latest(field: str) -> Column:
    """The field's value on the order's latest update that sets it."""
    v = F.col(field)
    return F.max_by(v, F.when(v.isNotNull(), _order_key()))


def latest_changes(updates: DataFrame, count_updates: bool = True) -> DataFrame:
    """Per order: the latest value of each field, the cancel flag and the last change time.

    ``cancelled`` is true when a cancellation is later than every update
    that set a shipped date.
    """
    key = _order_key()
    is_cancel = F.col("change_kind") == "shipment_cancelled"
    aggs = [_latest(f).alias(f) for f in FIELDS] + [
        F.max(F.when(is_cancel, key)).alias("_cancel"),
        F.max(F.when(F.col("shipped_date").isNotNull(), key)).alias("_ship"),
        F.max("changed_at").alias("last_changed_at"),
    ]
    if count_updates:
        aggs.append(F.count_distinct("change_seq").alias("updates"))
    g = updates.groupBy("order_id").agg(*aggs)
    cancelled = F.col("_cancel").isNotNull() & (
        F.col("_ship").isNull() | (F.col("_cancel") > F.col("_ship"))
    )
    cols = ["order_id", *FIELDS, cancelled.alias("cancelled"), "last_changed_at"]
    if count_updates:
        cols.append("updates")
    return g.select(*cols)


def shipment_feed_latest(updates: DataFrame) -> DataFrame:
    """Current shipping state per order as the feed alone describes it."""
    return latest_changes(updates)


def merge_latest(orders: DataFrame, latest: DataFrame) -> DataFrame:
    """Orders with the latest fed values in place of their own; other orders unchanged."""
    l = latest.select(
        "order_id",
        *[F.col(f).alias(f"_new_{f}") for f in FIELDS],
        F.col("cancelled").alias("_cancelled"),
    )
    merged = orders.join(l, "order_id", "left")
    shipped = F.when(F.col("_cancelled"), F.lit(None).cast("timestamp_ntz")).otherwise(
        F.coalesce(F.col("_new_shipped_date"), F.col("shipped_date"))
    )
    replaced = {
        "shipped_date": shipped,
        "ship_via": F.coalesce(F.col("_new_ship_via"), F.col("ship_via")),
        "freight": F.coalesce(F.col("_new_freight"), F.col("freight")),
    }
    return merged.select(
        *[replaced[c].alias(c) if c in replaced else F.col(c) for c in HEADER_COLUMNS]
    )


def apply_shipment_updates(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Orders with the change feed applied; updates for unknown orders are ignored."""
    return merge_latest(orders, latest_changes(updates, count_updates=False))


def unknown_order_updates(orders: DataFrame, updates: DataFrame) -> DataFrame:
    """Feed rows whose order is not in the order table, for quarantine."""
    return updates.join(orders.select("order_id"), "order_id", "left_anti")
