"""Licence notices in made-up texts against a plain search, also with very many of them."""

from __future__ import annotations

import random
import re

from orderlens.llm import licenses

PHRASES = {("cc", "by"): "cc-by", ("general", "public", "license"): "gpl", ("all", "rights", "reserved"): "reserved"}


def test_places_match_a_plain_search(spark):
    pick = random.Random(4)
    words = ["cc", "by", "CC", "By", "general", "public", "license", "all", "rights", "reserved", "x", "é", "accc"]
    texts = [None, "", " -- ", "cc by", "cc-by general public license"]
    texts += ["".join(pick.choice(words) + pick.choice([" ", ", ", "-", "\n"]) for _ in range(pick.randrange(80))) for _ in range(200)]
    df = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string").repartition(3)
    for row in licenses.scan(df).collect():
        own = re.findall("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+", (row["text"] or "").replace("CC", "cc").replace("B", "b"))
        found = [(k, name) for k in range(len(own)) for p, name in PHRASES.items() if tuple(own[k : k + len(p)]) == p]
        places = [k for k, _ in found] or [None]
        assert (row["n_words"], row["n_base"]) == (len(own), len(found))
        assert (row["first_word"], row["last_word"]) == (min(places), max(places))
        assert row["base_labels"] == ",".join(sorted({name for _, name in found}))


def test_very_many_tags_and_notices_in_one_text(spark):
    """Each match is looked at once; looking at the whole text for each would take hours."""
    text = "// SPDX-License-Identifier: MIT OR ISC\nfiller cc by\n" * 60_000
    row = licenses.scan(spark.createDataFrame([(1, text)], "doc_id long, text string")).first()
    assert row["n_base"] == 60_000 and row["labels"] == "cc-by,isc,mit"


def test_no_rows(spark):
    assert licenses.scan(spark.createDataFrame([], "doc_id long, text string")).count() == 0
