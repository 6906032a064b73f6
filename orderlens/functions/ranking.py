"""Row numbers over a whole table without one task holding it."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from ..session import checkpoint


def number_rows(df: DataFrame, order: Sequence[Column], name: str) -> DataFrame:
    """Add ``name``: 1, 2, 3 and so on without gaps, in the order of the given columns.

    Rows are range-partitioned by the order; each partition numbers its own
    rows and adds the sizes of the partitions in front.
    """
    ranged = checkpoint(df.repartitionByRange(*order).withColumn("_pid", F.spark_partition_id()))
    in_front = F.sum("_size").over(Window.orderBy("_pid")) - F.col("_size")
    sizes = ranged.groupBy("_pid").agg(F.count("*").alias("_size")).select("_pid", in_front.alias("_front"))
    within = F.row_number().over(Window.partitionBy("_pid").orderBy(*order))
    numbered = ranged.withColumn("_within", within).join(F.broadcast(sizes), "_pid")  # one row per partition
    return numbered.withColumn(name, F.col("_front") + F.col("_within")).drop("_pid", "_front", "_within")
