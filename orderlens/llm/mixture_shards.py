"""Shards that all hold the same mixture of sources.

The rows of each source are shuffled by a seeded hash and spread evenly over
the interval from 0 to 1. All rows in the order of these places are cut into
runs of equal length, the shards, so each one gets its share of every source.
"""

from __future__ import annotations

from math import isqrt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .tasks import keep


def interleave(df: DataFrame, n_shards: int, by: str = "source", seed: int = 0) -> DataFrame:
    """``df`` with the ``shard`` and the ``slot`` within the shard (from 0) of every row.

    Shards differ by one row at most. A null source is a source of its own.
    Rows are told apart by all of their columns; equal rows are
    interchangeable. Input columns named ``shard`` or ``slot`` are replaced,
    and an empty table stays empty. Rows are moved twice, so pass long texts
    by their ids.

    Ranks are counted within buckets whose number and size both grow with the
    square root of the table, so no task numbers a whole source.
    """
    source = F.when(F.col(by).isNull(), "").otherwise(F.concat(F.lit("="), F.col(by).cast("string")))
    shuffled = df.select(F.struct("*").alias("row"), source.alias("source"), F.xxhash64(F.lit(seed), "*").alias("key"))
    rows = keep(shuffled, "shard_rows")
    n_rows = rows.count()
    n_buckets = isqrt(n_rows) + 1

    rows = rows.withColumn("bucket", F.pmod("key", F.lit(n_buckets)))
    ranked = _numbered(rows, ["source", "bucket"], ["key"])
    # Where a source begins is random too: small sources would else all meet in the middle.
    phase = F.pmod(F.xxhash64(F.lit(seed), "source"), F.lit(1 << 32)) / float(1 << 32)
    place = (F.col("number") + phase) / F.col("total")
    bucket = F.least(F.floor(place * n_buckets), F.lit(n_buckets - 1))
    placed = keep(ranked.select("row", "source", place.alias("place"), bucket.alias("bucket")), "shard_places")

    shard = F.expr(f"number * {n_shards} div {max(n_rows, 1)}").cast("int")
    dealt = _numbered(placed, ["bucket"], ["place", "source"]).select("row", "number", shard.alias("shard"))
    first = F.expr(f"(shard * {n_rows}L + {n_shards - 1}) div {n_shards}")
    rest = [F.col("row")[c].alias(c) for c in df.columns if c not in ("shard", "slot")]
    return dealt.select(*rest, "shard", (F.col("number") - first).alias("slot"))


def _numbered(rows: DataFrame, keys: list[str], order: list[str]) -> DataFrame:
    """Number rows from 0 by bucket and ``order``, within the other keys; ``total`` is how many there are.

    The last of ``keys`` is the bucket.
    """
    *outer, bucket = keys
    sizes = rows.groupBy(*keys).agg(F.count("*").alias("size"))
    whole = Window.partitionBy(*outer)
    before = F.sum("size").over(whole.orderBy(bucket).rowsBetween(Window.unboundedPreceding, Window.currentRow))
    sizes = sizes.select(*keys, (before - F.col("size")).alias("before"), F.sum("size").over(whole).alias("total"))
    within = F.row_number().over(Window.partitionBy(*keys).orderBy(*order)) - 1
    return rows.withColumn("within", within).join(sizes, keys).withColumn("number", F.col("before") + F.col("within"))


def write_shards(sharded: DataFrame, folder: str) -> None:
    """Write every shard's rows to a folder of its own, ``shard=<number>``, in the order of their slots."""
    ordered = sharded.repartitionByRange("shard", "slot").sortWithinPartitions("shard", "slot")
    ordered.write.partitionBy("shard").parquet(folder)
