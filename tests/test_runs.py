"""The dashboard's whole run writes every report, customer segments included."""

from __future__ import annotations

from orderlens.plans import runs


def test_dashboard_run_writes_consistent_segments(spark, sf0001, tmp_path):
    written = {r["report"]: r["rows"] for r in runs.dashboard_refresh(spark, sf0001, str(tmp_path / "out")).collect()}
    assert {"kpis", "customer_segments", "segment_counts", "segment_profile", "top_rules"} <= set(written)
    assert written["segment_counts"] == written["segment_profile"]
    for report in ("segment_counts", "segment_profile"):
        sizes = spark.read.parquet(str(tmp_path / "out" / report)).agg({"customers": "sum"}).first()[0]
        assert sizes == written["customer_segments"]
