"""Ranked search of made-up items in made-up documents against a plain scoring of all pairs."""

from __future__ import annotations

import random
import re
from collections import Counter
from math import floor, log

import numpy as np
import pytest

from orderlens.llm import lexical_search

TERMS = re.compile("[^\x00-\x2f\x3a-\x40\x5b-\x60\x7b-\x7f]+")


def terms(text):
    return [re.sub("[A-Z]", lambda m: m[0].lower(), t) for t in TERMS.findall(text or "")]


def plain(docs, items, k):
    counts = [(i, Counter(terms(t))) for i, t in docs]
    held = Counter(t for _, own in counts for t in own)
    n_docs, total = sum(bool(own) for _, own in counts), sum(own.total() for _, own in counts)
    out = []
    for item, text in items:
        scores = []
        for doc, own in counts:
            m = 50 + (50 * own.total() * n_docs) // max(total, 1)
            score = sum(
                floor(1000 * log((2 * n_docs + 2) / (2 * held[t] + 1))) * (10**9 * own[t] // (1000 * own[t] + 20 * m))
                for t in set(terms(text))
                if own[t]
            )
            if score > 0:
                scores.append((-score, doc is not None, doc or 0))
        out += [(item, r, d if known else None, -s) for r, (s, known, d) in enumerate(sorted(scores)[:k], 1)]
    return Counter(out)


@pytest.fixture(scope="module")
def tables():
    pick = random.Random(11)
    words = [f"w{i}" for i in range(300)] + ["Été", "漢字"]
    weights = [1 / (i + 1) for i in range(len(words))]
    docs = [(i, " ".join(pick.choices(words, weights, k=pick.randrange(1, 80)))) for i in range(900)]
    docs += [(i + 900, docs[7][1]) for i in range(60)]  # more copies than ranks
    docs += [(None, "W250 w251"), (2000, None), (2001, ""), (2002, " .,_ "), (2003, "w9 " * 3000), (7, docs[7][1])]
    items = [(i, " ".join(pick.choices(words, k=pick.randrange(1, 40)))) for i in range(25)]
    items += [(30, docs[7][1]), (30, "w250"), (None, "w250 w3"), (31, None), (32, "!"), (33, "unheard of"), (34, "w0")]
    return docs, items


@pytest.mark.parametrize(("postings", "chars"), [(2_000_000, 5_000_000), (3000, 1500)])
def test_ranks_match_a_plain_scoring(spark, tables, monkeypatch, postings, chars):
    """Also with many small indexes and several blocks of items."""
    monkeypatch.setattr(lexical_search, "POSTINGS", postings)
    docs, items = tables
    df = spark.createDataFrame(docs, "doc_id long, text string").repartition(3)
    asked = spark.createDataFrame(items, "item_id long, text string")
    found = lexical_search.rank_documents(df, asked, k=20, block_chars=chars)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert Counter(map(tuple, found.collect())) == plain(docs, items, 20)


def test_blocks_hold_similar_documents():
    """Documents of two kinds share one term; no block mixes them."""
    n = 200
    kind = np.arange(n) // 5 % 2
    terms = np.stack([np.zeros(n, int), 1 + kind], 1).ravel()
    own = lexical_search.Postings(np.arange(n), np.arange(n + 1) * 2, terms, np.ones(2 * n, int))
    blocks = lexical_search.cluster(own, 3).tolist()
    assert len(set(blocks)) > 1
    assert all(len({k for k, own in zip(kind.tolist(), blocks) if own == b}) == 1 for b in set(blocks))


def test_no_rows(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    items = spark.createDataFrame([("a", "some words")], "item_id string, text string")
    assert lexical_search.rank_documents(docs, items).count() == 0
    some = spark.createDataFrame([(1, "some words")], "doc_id long, text string")
    assert lexical_search.rank_documents(some, items.limit(0)).count() == 0
    assert lexical_search.rank_documents(some, items).collect() == [("a", 1, 1, 2 * 287 * 333_333)]
