"""Token operators on tables without rows."""

from __future__ import annotations

import os

from orderlens.llm import byte_bpe, token_files


def test_no_rows(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string")
    folder = os.environ["TOKENIZER_DIR"]
    ranks = byte_bpe.read_ranks(os.path.join(folder, "byte_bpe_50k.tiktoken"))
    assert byte_bpe.decode(byte_bpe.encode(empty, ranks), ranks).count() == 0
    with open(os.path.join(folder, "word_bpe_49k.json"), encoding="utf-8") as definition:
        shards = token_files.write_token_files(empty, str(tmp_path / "out"), definition.read(), end_id=1)
    assert shards == [] and token_files.read_token_files(spark, str(tmp_path / "out"), shards).count() == 0
