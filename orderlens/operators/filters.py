"""Date cleaning and the dashboard's filter.

The dashboard drops lines without an order date, offers the distinct
category and carrier names as filter options, and keeps the lines whose
order date falls in an inclusive calendar range and whose category and
carrier are among the chosen ones. Because the option lists leave out
NULL, the default filter still removes lines without a category or
carrier.
"""

from __future__ import annotations

import datetime as dt
from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from ..sources.tables import require_columns
from .model import WIDE_COLUMNS


def clean_order_dates(wide: DataFrame) -> DataFrame:
    """Lines with a usable order date.

    A timestamp column is usable when it is set; text dates are parsed and
    kept when they parse.
    """
    require_columns(wide, ["order_date"], "clean_order_dates input")
    if dict(wide.dtypes)["order_date"] == "string":
        wide = wide.withColumn("order_date", F.col("order_date").try_cast("timestamp_ntz"))
    return wide.where(F.col("order_date").isNotNull())


def date_bounds(clean: DataFrame) -> DataFrame:
    """One row: calendar dates of the earliest and latest order date."""
    return clean.agg(
        F.to_date(F.min("order_date")).alias("first_date"),
        F.to_date(F.max("order_date")).alias("last_date"),
    )


def distinct_values(df: DataFrame, column: str) -> DataFrame:
    """Sorted distinct non-NULL values of one column, compared exactly."""
    return df.select(column).where(F.col(column).isNotNull()).distinct().orderBy(column)


def _as_date(value) -> dt.date:
    if isinstance(value, dt.datetime):
        return value.date()
    if isinstance(value, dt.date):
        return value
    return dt.date.fromisoformat(str(value))


def _choice(column: str, chosen: Sequence[str] | None):
    c = F.col(column)
    if chosen is None:
        return c.isNotNull()
    chosen = list(chosen)
    if not chosen:
        return F.lit(False)
    return c.isin(chosen)


def filter_sales(
    clean: DataFrame,
    start=None,
    end=None,
    categories: Sequence[str] | None = None,
    shippers: Sequence[str] | None = None,
) -> DataFrame:
    """The dashboard filter.

    ``start`` and ``end`` are calendar dates, both inclusive; one alone means
    that single day, reversed bounds are swapped, and none means the whole
    range. ``categories`` and ``shippers`` of ``None`` mean every listed
    (non-NULL) value; an empty list selects nothing. The date test compares
    the bare timestamp column with two literals so that it reaches the scan.
    """
    require_columns(clean, ["order_date", "category_name", "shipper_name"], "filter_sales input")
    cond = _choice("category_name", categories) & _choice("shipper_name", shippers)
    if start is not None or end is not None:
        lo = _as_date(start if start is not None else end)
        hi = _as_date(end if end is not None else start)
        if lo > hi:
            lo, hi = hi, lo
        lo_ts = F.lit(f"{lo.isoformat()} 00:00:00").cast("timestamp_ntz")
        hi_ts = F.lit(f"{(hi + dt.timedelta(days=1)).isoformat()} 00:00:00").cast("timestamp_ntz")
        od = F.col("order_date")
        cond = cond & (od >= lo_ts) & (od < hi_ts)
    return clean.where(cond)


def preview_rows(filt: DataFrame, n: int = 200) -> DataFrame:
    """The first ``n`` lines by order date, order, product, then every other column."""
    lead = ["order_date", "order_id", "product_id"]
    rest = [c for c in WIDE_COLUMNS if c not in lead and c in filt.columns]
    order = [F.col(c).asc_nulls_last() for c in lead + rest]
    return filt.orderBy(*order).limit(n)
