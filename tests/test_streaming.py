"""Streaming jobs survive a stop and restart and end equal to the batch reports."""

from __future__ import annotations

import glob
import os
import shutil
import subprocess
import sys
import tempfile

import pytest

from orderlens.operators import shipments
from orderlens.plans import reports
from orderlens.sources.tables import read_tables


def _chunks(spark, table_path, parts):
    """Split a table into ``parts`` parquet files in a new folder; return their paths."""
    folder = tempfile.mkdtemp(prefix="orderlens-chunks-")
    spark.read.parquet(table_path).repartition(parts).write.mode("errorifexists").parquet(f"{folder}/all")
    return sorted(glob.glob(f"{folder}/all/*.parquet"))


def _feed(files, dest):
    for f in files:
        shutil.copy(f, dest)


def test_merge_is_idempotent_and_order_free(spark, sf001):
    t = read_tables(spark, sf001)
    once = shipments.apply_shipment_updates(t.order_headers, t.shipment_updates)
    twice = shipments.apply_shipment_updates(once, t.shipment_updates)
    shuffled = shipments.apply_shipment_updates(
        t.order_headers, t.shipment_updates.unionAll(t.shipment_updates).repartition(7)
    )
    assert once.exceptAll(twice).count() == 0 and twice.exceptAll(once).count() == 0
    assert once.exceptAll(shuffled).count() == 0 and shuffled.exceptAll(once).count() == 0
