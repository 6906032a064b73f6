"""The reporting model: four views and the wide order-line table.

The views follow the order-entry database:

* ``sales_lines``: order lines with product, category and money measures,
* ``order_logistics``: one row per order with carrier, employee, delivery
  days and a late flag,
* ``product_inventory``: products with a known category and supplier and
  their stock value,
* ``customer_dim``: the customer list.

``order_lines`` builds the 29-column wide table (sales lines enriched with
logistics, inventory and customer columns) in one plan. The large line
table is shuffled once, by ``order_id``; lookups that are small enough are
broadcast, and the customer join is done on the order side, which is
several times smaller than the line side.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from ..functions.columns import MONEY
from ..sources.tables import Tables

SALES_COLUMNS = (
    "order_id", "customer_id", "order_date", "product_id", "product_name", "category_name",
    "unit_cost", "unit_price", "quantity", "discount", "gross_sales", "net_sales", "profit",
)
LOGISTICS_COLUMNS = (
    "shipped_date", "required_date", "freight", "ship_country", "shipper_name",
    "employee_name", "delivery_duration", "is_late",
)
INVENTORY_COLUMNS = (
    "units_in_stock", "reorder_level", "discontinued", "supplier_name", "stock_value",
)
CUSTOMER_COLUMNS = ("company_name", "country", "city")
WIDE_COLUMNS = SALES_COLUMNS + LOGISTICS_COLUMNS + INVENTORY_COLUMNS + CUSTOMER_COLUMNS

#: Order lines that a task joins and groups by order, which bounds its memory.
LINES_PER_TASK = 250_000


def gross_sales(unit_price: Column, quantity: Column) -> Column:
    """unit_price * quantity, exact."""
    return (unit_price * quantity).cast(MONEY)


def net_sales(unit_price: Column, quantity: Column, discount: Column) -> Column:
    """unit_price * quantity * (1 - discount), exact to 8 places."""
    keep = (F.lit(1) - discount).cast("decimal(5,4)")
    return ((unit_price * quantity).cast("decimal(30,4)") * keep).cast(MONEY)


def line_profit(net: Column, quantity: Column, unit_cost: Column) -> Column:
    """net_sales - quantity * unit_cost, exact to 8 places."""
    return (net.cast("decimal(36,8)") - (quantity * unit_cost).cast("decimal(30,4)")).cast(MONEY)


def delivery_days(order_date: Column, shipped_date: Column) -> Column:
    """Calendar days from the order's date to the shipment's date (midnights crossed)."""
    return F.datediff(F.to_date(shipped_date), F.to_date(order_date))


def late_flag(shipped_date: Column, required_date: Column) -> Column:
    """1 when shipped after the required time, else 0 (also when either is missing)."""
    return F.when(shipped_date > required_date, F.lit(1)).otherwise(F.lit(0))


def _categories(t: Tables) -> DataFrame:
    cats = t.categories.select("category_id", "category_name")
    return cats


def _suppliers(t: Tables) -> DataFrame:
    sup = t.suppliers.select(
        F.col("supplier_id").alias("sup_id"), F.col("company_name").alias("supplier_name")
    )
    return sup


def product_dim(t: Tables) -> DataFrame:
    """Products with a matched category, carrying the inventory columns.

    The inventory columns are set only when the supplier matches as well,
    as the inventory view requires; otherwise they are NULL.
    """
    p = t.products.select(
        "product_id", "product_name", "category_id", "supplier_id", "unit_cost",
        "units_in_stock", "reorder_level", "discontinued",
    )
    joined = p.join(_categories(t), "category_id", "inner").join(
        _suppliers(t), F.col("supplier_id") == F.col("sup_id"), "left"
    )
    has_supplier = F.col("sup_id").isNotNull()

    def inv(c: Column) -> Column:
        return F.when(has_supplier, c)

    return joined.select(
        "product_id", "product_name", "category_name", "unit_cost",
        inv(F.col("units_in_stock")).alias("units_in_stock"),
        inv(F.col("reorder_level")).alias("reorder_level"),
        inv(F.col("discontinued")).alias("discontinued"),
        F.col("supplier_name"),
        inv((F.col("units_in_stock") * F.col("unit_cost")).cast(MONEY)).alias("stock_value"),
    )


def order_dim(t: Tables, *, customer: bool = True) -> DataFrame:
    """One row per order with the logistics columns and, optionally, the customer's."""
    h = t.order_headers
    shippers = t.shippers.select(
            F.col("shipper_id"), F.col("company_name").alias("shipper_name")
        )
    employees = t.employees.select(
            "employee_id",
            F.concat(F.col("first_name"), F.lit(" "), F.col("last_name")).alias("employee_name"),
        )
    o = (
        h.join(shippers, h.ship_via == shippers.shipper_id, "left")
        .join(employees, "employee_id", "left")
        .select(
            "order_id", "customer_id", "order_date", "shipped_date", "required_date",
            "freight", "ship_country", "shipper_name", "employee_name",
            delivery_days(F.col("order_date"), F.col("shipped_date")).alias("delivery_duration"),
            late_flag(F.col("shipped_date"), F.col("required_date")).alias("is_late"),
        )
    )
    if customer:
        cust = t.customers.select("customer_id", *CUSTOMER_COLUMNS)
        o = o.join(cust, "customer_id", "left")
    return o


def sales_lines(t: Tables) -> DataFrame:
    """The sales view: order lines whose order, product and category all match."""
    d = t.order_details
    p = t.products.select("product_id", "product_name", "category_id", "unit_cost").join(
        _categories(t), "category_id", "inner"
    )
    h = t.order_headers.select("order_id", "customer_id", "order_date")
    lines = d.join(p, "product_id", "inner").join(h, "order_id", "inner")
    return _with_measures(lines).select(*SALES_COLUMNS)


def _with_measures(lines: DataFrame) -> DataFrame:
    price, qty = F.col("unit_price"), F.col("quantity")
    net = net_sales(price, qty, F.col("discount"))
    return lines.withColumns(
        {
            "gross_sales": gross_sales(price, qty),
            "net_sales": net,
            "profit": line_profit(net, qty, F.col("unit_cost")),
        }
    )


def order_logistics(t: Tables) -> DataFrame:
    """The logistics view: one row per order."""
    return order_dim(t, customer=False).select("order_id", "customer_id", *LOGISTICS_COLUMNS)


def product_inventory(t: Tables) -> DataFrame:
    """The inventory view: products whose category and supplier both match, sold or not."""
    p = t.products.select(
        "product_id", "product_name", "category_id", "supplier_id", "units_in_stock",
        "reorder_level", "discontinued", "unit_cost",
    )
    return (
        p.join(_categories(t), "category_id", "inner")
        .join(_suppliers(t), F.col("supplier_id") == F.col("sup_id"), "inner")
        .select(
            "product_id", "product_name", "units_in_stock", "reorder_level", "discontinued",
            "category_name", "supplier_name",
            (F.col("units_in_stock") * F.col("unit_cost")).cast(MONEY).alias("stock_value"),
        )
    )


def customer_dim(t: Tables) -> DataFrame:
    """The customer view."""
    return t.customers.select("customer_id", "company_name", "country", "city")


def tasks_by_order(t: Tables) -> int:
    """How many tasks deal the order lines into shares of about :data:`LINES_PER_TASK`."""
    return t.order_details.count() // LINES_PER_TASK + 1


def join_orders(lines: DataFrame, orders: DataFrame, how: str, tasks: int) -> DataFrame:
    """Join lines and orders in ``tasks`` tasks; grouping the result by order needs no further shuffle.

    Adaptive execution leaves this number alone, while it would merge tasks
    by their compressed size, which says little of the memory they take.
    """
    return lines.repartition(tasks, "order_id").join(orders.repartition(tasks, "order_id"), "order_id", how)


def order_lines(t: Tables, *, customer: bool = True, tasks: int | None = None) -> DataFrame:
    """The wide order-line table: one row per sales line, 29 columns.

    With ``customer=False`` the three customer columns are left out, which
    saves the customer join for reports that do not read them. ``tasks`` is for
    reports that go on by order, see :func:`join_orders`.
    """
    products = product_dim(t)
    orders = order_dim(t, customer=customer)
    lines = t.order_details.join(products, "product_id", "inner")
    lines = join_orders(lines, orders, "inner", tasks) if tasks else lines.join(orders, "order_id", "inner")
    cols = WIDE_COLUMNS if customer else WIDE_COLUMNS[: -len(CUSTOMER_COLUMNS)]
    return _with_measures(lines).select(*cols)


def register_views(t: Tables) -> None:
    """Register the four reporting views and the wide table for SQL."""
    sales_lines(t).createOrReplaceTempView("sales_lines")
    order_logistics(t).createOrReplaceTempView("order_logistics")
    product_inventory(t).createOrReplaceTempView("product_inventory")
    customer_dim(t).createOrReplaceTempView("customer_dim")
    order_lines(t).createOrReplaceTempView("order_lines")
