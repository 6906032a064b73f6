"""A hand-made set of base tables with one case per edge.

All rows are made up for the tests: two categories, one supplier, two
carriers, one employee without a last name, four customers, a product
without a category and one without a supplier, an order without a date,
an unshipped order and an order without a carrier.
"""

from __future__ import annotations

import datetime as dt
from decimal import Decimal

from orderlens.sources.tables import TABLE_SCHEMAS, Tables


def _ts(s):
    return None if s is None else dt.datetime.fromisoformat(s)


def _d(v):
    return None if v is None else Decimal(str(v))


def fixture_tables(spark) -> Tables:
    rows = {
        "categories": [(1, "Drinks", None), (2, "Snacks", "Salty")],
        "suppliers": [(1, "Acme", "DE", "Bonn")],
        "shippers": [(1, "Fast", "1"), (2, "Slow", "2")],
        "employees": [(1, "Ada", "Lane", None, None, None, None), (2, "Bo", None, None, None, None, None)],
        "customers": [
            ("C1", "Alpha", None, None, "Bonn", "DE"),
            ("C2", "Beta", None, None, "Lyon", "FR"),
            ("C3", "Gamma", None, None, "Reno", "US"),
            ("C4", "Delta", None, None, "Waco", "US"),
        ],
        "products": [
            (1, "Tea", 1, 1, None, _d(10), _d(6), 5, 0, 10, False),
            (2, "Cola", 1, 1, None, _d(10), _d(9), 10, 0, 10, False),
            (3, "Nuts", None, 2, None, _d(20), _d(25), 1, 0, 5, True),
            (4, "Chips", 1, 2, None, _d(5), _d(2), 0, 0, 5, False),
            (5, "Mystery", 1, None, None, _d(5), _d(1), 9, 0, 1, False),
        ],
        "order_headers": [
            (1, "C1", 1, _ts("2024-01-05 00:00:00"), _ts("2024-01-15 00:00:00"), _ts("2024-01-20 00:00:00"), 1, _d(10), None, "DE"),
            (2, "C2", 2, _ts("2024-01-31 23:00:00"), _ts("2024-02-10 00:00:00"), _ts("2024-02-01 01:00:00"), 1, _d(20), None, "FR"),
            (3, "C1", 1, _ts("2024-03-10 00:00:00"), _ts("2024-03-20 00:00:00"), None, 2, _d(30), None, "DE"),
            (4, "C3", None, _ts("2024-03-15 00:00:00"), _ts("2024-03-25 00:00:00"), _ts("2024-03-24 00:00:00"), None, _d(40), None, "US"),
            (5, "C4", 1, _ts("2024-03-31 12:00:00"), _ts("2024-04-05 00:00:00"), _ts("2024-04-05 00:00:00"), 2, _d(50), None, "US"),
            (6, "C4", 1, None, None, None, 2, _d(60), None, "US"),
        ],
        "order_details": [
            (1, 1, _d(10), 10, _d(0)),
            (1, 2, _d(10), 5, _d("0.1")),
            (1, 3, _d(20), 2, _d(0)),
            (2, 1, _d(10), 1, _d(0)),
            (3, 1, _d(10), 2, _d(0)),
            (3, 2, _d(10), 1, _d(0)),
            (3, 3, _d(20), 1, _d(0)),
            (4, 2, _d(10), 3, _d(0)),
            (5, 1, _d(10), 4, _d("0.25")),
            (5, 5, _d(5), 1, _d(0)),
            (6, 2, _d(10), 1, _d(0)),
        ],
        "shipment_updates": [],
    }
    frames = {name: spark.createDataFrame(data, TABLE_SCHEMAS[name]) for name, data in rows.items()}
    return Tables(spark, None, frames)
