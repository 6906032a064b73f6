"""Every report that has reference SQL matches DuckDB's answer.

Runs at sf0.01 and on the small odd tables, which hold NULLs, repeated
rows and repeated keys.
"""

from __future__ import annotations

import os

import pytest

from orderlens.operators.sql import available
from orderlens.plans import catalog

from .compare import assert_same_rows
from .conftest import data_root

ORDERED = {"preview_rows", "worst_loss_lines", "monthly_trend", "monthly_sales_profit_trend"}


@pytest.mark.parametrize("name", available())
def test_report_matches_reference_sql(spark, sf001, name):
    run = catalog.REPORTS[name]
    assert_same_rows(run(spark, sf001), sf001, name, ordered=name in ORDERED)


@pytest.mark.parametrize("name", available())
def test_report_matches_reference_sql_on_odd_rows(spark, name):
    odd = os.path.join(data_root(), "odd")
    if not os.path.isdir(odd):
        pytest.skip("no odd tables next to the scale folders")
    run = catalog.REPORTS[name]
    assert_same_rows(run(spark, odd), odd, name, ordered=name in ORDERED)
