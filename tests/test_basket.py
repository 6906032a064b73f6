"""Item sets and rules against brute force over small baskets."""

from __future__ import annotations

import itertools
import random

import pytest
from orderlens.plans import reports

# Made-up baskets, including empty ones and one repeated.
BASKETS = [
    ["a", "b", "c"], ["a", "b"], ["a", "c"], ["b", "c"], ["a", "b", "c", "d"],
    [], ["a"], ["a", "b", "c"], ["d"], [],
]


def _brute(baskets, min_support, max_len):
    n = len(baskets)
    items = sorted({i for b in baskets for i in b})
    out = {}
    for k in range(1, (max_len or len(items)) + 1):
        for combo in itertools.combinations(items, k):
            freq = sum(1 for b in baskets if set(combo) <= set(b))
            if freq / n >= min_support:
                out[combo] = freq
    return out


@pytest.fixture(scope="module")
def frame(spark):
    return spark.createDataFrame(
        [(i, sorted(b)) for i, b in enumerate(BASKETS)], "order_id bigint, items array<string>"
    )


def test_cross_sell_of_a_whole_table(spark, sf0001):
    found = reports.cross_sell_recommendations(spark, sf0001)
    assert found.columns == ["order_id", "product_name", "lift"] and found.count() == found.dropDuplicates(["order_id", "product_name"]).count() > 0
