"""Token alignment of made-up texts against a plain restatement over whole texts."""

from __future__ import annotations

import os
import random
from collections import Counter, defaultdict

import pytest
from pyspark.sql import functions as F

from orderlens.llm import token_alignment

ODD = [
    None, "", " ", "  two  spaces ", "tab\tand\nlines \n\n  end\r\nif (a);\r\n", "<s> <|endoftext|> </s><unk>", "a▁b",
    "naïve café — 漢字かな 🙂🙂 x　y   z", "z" * 5000, "1234567890 " * 50, "\x00 nul", "don't won't",
]


@pytest.fixture(scope="module")
def files():
    folder = os.environ["TOKENIZER_DIR"]
    with open(os.path.join(folder, "byte_bpe_50k.json"), encoding="utf-8") as a:
        with open(os.path.join(folder, "piece_bpe_32k.model"), "rb") as b:
            return a.read(), b.read()


def plain(texts, files):
    """Per text: ids of both, groups and links, by comparing every pair of ends."""
    from sentencepiece import SentencePieceProcessor
    from tokenizers import Tokenizer, decoders

    tokenizer, model = Tokenizer.from_str(files[0]), SentencePieceProcessor(model_proto=files[1])
    tokenizer.encode_special_tokens = True
    signs = {c: bytes([b]) for b in range(256) for c in [_sign(b)]}
    out = []
    for text in texts:
        if not text:
            out.append(([], [], []))
            continue
        a = tokenizer.encode(" " + text, add_special_tokens=False)
        b = model.encode(text)
        raw_a = [b"".join(signs[c] for c in t) for t in a.tokens]
        raw_b = [bytes([int(p[3:5], 16)]) if model.is_byte(i) else p.replace("▁", " ").encode() for i, p in zip(b, model.id_to_piece(b))]
        if not b"".join(raw_a) == b"".join(raw_b) == (" " + text).encode():
            out.append(([], [], []))
            continue
        ends = [[len(b"".join(raw[: i + 1])) for i in range(len(raw))] for raw in (raw_a, raw_b)]
        groups, old = [], 0
        for end in sorted(set(ends[0]) & set(ends[1])):
            groups.append(tuple([t for t, e in zip(ids, own) if old < e <= end] for ids, own in zip((a.ids, b), ends)))
            old = end
        out.append((a.ids, b, groups))
    return out


def _sign(b):
    """The character that stands for a byte: itself if printable, else the next one from 256 on."""
    hidden = [*range(33), *range(127, 161), 173]
    return chr(256 + hidden.index(b)) if b in hidden else chr(b)


def test_groups_links_and_counts(spark, files):
    pick = random.Random(5)
    words = ["alignment", "of", "tokenizers", "Überraschung", "año", "x1y2", "snowman☃", "hello,", "world!\n", "...", "42%"]
    texts = ODD + [" ".join(pick.choice(words) for _ in range(pick.randrange(40))) for _ in range(40)] + ["same text"] * 5
    df = spark.createDataFrame([(i, t, "old") for i, t in enumerate(texts)], "doc_id long, text string, n_links string")
    aligned = token_alignment.align_tokens(df.repartition(4), *files).withColumn("copy", F.col("links"))
    found = {r["doc_id"]: r for r in token_alignment.count_links(aligned).collect()}
    expected = plain(texts, files)
    links = [[(x, y) for a, b in groups for x in a for y in b] for _, _, groups in expected]
    counts = Counter(pair for own in links for pair in set(own))
    top = defaultdict(int)
    for (x, _), n in counts.items():
        top[x] = max(top[x], n)
    assert len(found) == len(texts)
    for i, (a, b, groups) in enumerate(expected):
        row = found[i]
        assert (row["n_a"], row["n_b"], row["n_groups"]) == (len(a), len(b), len(groups)), texts[i]
        assert row["groups"] == ";".join(",".join(map(str, x)) + "|" + ",".join(map(str, y)) for x, y in groups)
        assert sorted(row["copy"]) == sorted(x << 32 | y for x, y in links[i])
        assert row["n_links"] == len(links[i])
        assert row["n_best"] == sum(counts[p] == top[p[0]] for p in links[i])
        assert row["count_sum"] == sum(counts[p] for p in links[i])


def test_texts_aligned_in_pieces_share_their_counts(spark, files, monkeypatch):
    texts = [f"text number {i} of a few" for i in range(20)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").coalesce(1)
    whole = token_alignment.align_tokens(df, *files).drop("chunk").collect()
    monkeypatch.setattr(token_alignment, "PIECE_BYTES", 60)
    pieces = token_alignment.align_tokens(df, *files)
    assert pieces.drop("chunk").collect() == whole
    assert pieces.select("chunk").distinct().count() == 1


def test_no_rows(spark, files):
    empty = spark.createDataFrame([], "doc_id long, text string")
    assert token_alignment.count_links(token_alignment.align_tokens(empty, *files)).count() == 0
