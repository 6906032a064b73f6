"""Connected components of a graph whose edges are rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tasks import keep


def components(edges: DataFrame) -> DataFrame:
    """The smallest node that each node can reach: columns ``node`` and ``root``.

    ``edges`` has two long columns, ``a`` and ``b``; nulls and loops are left
    out. Rounds alternate between joining a node's larger neighbours, then
    its smaller ones, to the smallest node around, until every component is
    a star. Each round is written to the shared folder. Nodes with many
    edges are reduced to a minimum before the shuffle.
    """
    edges = keep(_links(edges.select("a", "b")), "edges")
    before = None
    while True:
        state = edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(20,0)"))).first()
        if state == before:
            return edges.select(F.col("a").alias("node"), F.col("b").alias("root")).union(
                edges.select("b", "b").distinct()
            )
        before = state
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("least"))
        edges = _links(both.where("b > a").join(least, "a").select("b", "least"))
        least = edges.groupBy("a").agg(F.min("b").alias("least"))
        joined = edges.join(least, "a")
        edges = keep(_links(joined.select("b", "least").union(joined.select("a", "least"))), "edges")


def _links(edges: DataFrame) -> DataFrame:
    """Distinct edges from the larger node ``a`` to the smaller ``b``."""
    a, b = edges.columns
    return (
        edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    )
