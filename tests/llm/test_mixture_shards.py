"""Shards of made-up rows: sizes, slots and mixtures."""

from __future__ import annotations

from collections import Counter

from pyspark.sql import functions as F

from orderlens.llm.mixture_shards import interleave, write_shards


def test_every_shard_has_the_mixture(spark, tmp_path):
    """One source holds a third of the rows, many hold a single one; ids, sources and whole rows repeat."""
    rows = [(i, "big") for i in range(700)] + [(i, "small") for i in range(80)] + [(i, f"own {i}") for i in range(1100)]
    rows += [(None, None)] * 40 + [(5, "big")] * 30 + [(7, "")] * 9
    df = spark.createDataFrame(rows, "doc_id long, source string").withColumn("slot", F.lit("old"))
    df = df.withColumn("number", F.col("doc_id"))
    sharded = interleave(df, 8)
    found = sharded.collect()
    assert sharded.columns == ["doc_id", "source", "number", "shard", "slot"]
    assert Counter((r["doc_id"], r["source"]) for r in found) == Counter(rows)
    sizes = Counter(r["shard"] for r in found)
    assert sorted(sizes) == list(range(8)) and max(sizes.values()) - min(sizes.values()) <= 1
    for shard, size in sizes.items():
        own = [r for r in found if r["shard"] == shard]
        assert sorted(r["slot"] for r in own) == list(range(size))
        for source, total in [("big", 730), ("small", 80), (None, 40), ("", 9)]:
            assert abs(sum(r["source"] == source for r in own) - total / 8) < 2 + total / 100
        assert 100 < sum((r["source"] or "").startswith("own") for r in own) < 175

    write_shards(sharded, str(tmp_path / "shards"))
    back = spark.read.parquet(str(tmp_path / "shards/shard=3"))
    assert sorted(map(tuple, back.collect()), key=str) == sorted(
        ((r["doc_id"], r["source"], r["number"], r["slot"]) for r in found if r["shard"] == 3), key=str
    )


def test_order_depends_on_the_seed_alone(spark):
    df = spark.createDataFrame([(i, "ab"[i % 2]) for i in range(50)], "doc_id long, source string")

    def places(df, seed):
        return {r["doc_id"]: (r["shard"], r["slot"]) for r in interleave(df, 3, seed=seed).collect()}

    assert places(df, 1) == places(df.repartition(7), 1) != places(df, 2)


def test_few_and_no_rows(spark):
    df = spark.createDataFrame([(1, "a"), (2, None)], "doc_id long, source string")
    assert {r["slot"] for r in interleave(df, 8).collect()} == {0}
    assert interleave(df.limit(0), 8).count() == 0
