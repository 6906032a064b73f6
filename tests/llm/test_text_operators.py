"""Corpus operators on made-up texts, against plain restatements in Python."""

from __future__ import annotations

import os
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from orderlens.llm import (
    byte_bpe,
    decontamination,
    jaccard_join,
    language_id,
    licenses,
    ngram_lm,
    pii,
    quality_rules,
    repeated_text,
    token_files,
)

WORDS = re.compile("[^\x00-\x2f\x3a-\x60\x7b-\x7f]+")
TOKENS = re.compile("[^\x20\x09-\x0d]+")


@pytest.fixture(scope="module")
def texts():
    """Made-up documents: null, empty, blank and very long texts, copies and near copies."""
    pick = random.Random(3)
    words = ["alpha", "beta", "Gamma", "dé", "ünter", "x1", "the", "of", "漢字", "it's"]
    long = " ".join(pick.choice(words) for _ in range(400))
    near = long.replace("Gamma", "delta", 3)
    rows = [None, "", " \n\t ", "one", long, long, near, long[:900], "z" * 30_000, "a b c\na b c\na b c"]
    return rows + [" ".join(pick.choice(words) for _ in range(pick.randrange(60))) for _ in range(60)]


@pytest.fixture(scope="module")
def docs(spark, texts):
    rows = [(i, t, "en", 7) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, lang string, n_words int").repartition(5)


def by_id(df, *columns):
    return {r["doc_id"]: tuple(r[c] for c in columns) for r in df.collect()}


def lower(text):
    return re.sub("[A-Z]", lambda m: m[0].lower(), text or "")


def test_byte_bpe_round_trip_and_reference_ids(docs, texts):
    import tiktoken

    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    plain = tiktoken.Encoding("plain", pat_str=byte_bpe.SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
    found = by_id(byte_bpe.decode(byte_bpe.encode(docs, ranks), ranks), "ids", "decoded")
    for i, text in enumerate(texts):
        assert found[i] == (plain.encode_ordinary(text or ""), (text or "").encode())


def test_byte_bpe_encodes_a_large_batch_in_pieces(spark, monkeypatch):
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    empty = spark.createDataFrame([], "text string")
    monkeypatch.setattr(type(empty), "mapInArrow", lambda self, run, schema: run)
    batch = pa.RecordBatch.from_pydict({"text": ["some words " * 1000] * 400})
    sizes = [piece.num_rows for piece in byte_bpe.encode(empty, ranks)(iter([batch]))]
    assert sum(sizes) == 400
    assert max(sizes) * 11_000 <= byte_bpe.ENCODED_BYTES


def test_token_files_hold_every_document_in_order(spark, docs, texts, tmp_path):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    tokenizer = Tokenizer.from_file(path)
    tokenizer.encode_special_tokens = True
    with open(path, encoding="utf-8") as source:
        shards = token_files.write_token_files(docs, str(tmp_path / "out"), source.read(), end_id=1, length=64)
    found = by_id(token_files.read_token_files(spark, str(tmp_path / "out"), shards), "start", "ids")
    start = 0
    for i, text in enumerate(texts):
        ids = tokenizer.encode(text or "", add_special_tokens=False).ids + [1]
        assert found[i] == (start, b"".join(n.to_bytes(4, "little") for n in ids))
        start += len(ids)
    files, root = token_files.open_folder(str(tmp_path / "out"))
    ids, mask = token_files.Shard(files, f"{root}/shard-{shards[0][0]:06d}.arrow").sequence(0)
    assert len(ids) == len(mask) == 64


def test_leaks_match_a_plain_search(spark, docs, texts):
    items = [(1, " ".join(texts[4].split()[20:45])), (20, "One"), (3, None), (None, "ünter the"), (5, "not there at all")]
    benchmark = spark.createDataFrame(items, "item_id long, text string")
    windows = []
    for item, text in items:
        words = WORDS.findall(lower(text))
        windows += [(item, words[k : k + 10]) for k in range(max(len(words) - 9, min(len(words), 1)))]
    one_block = by_id(decontamination.find_leaks(docs, benchmark), "n_words", "n_hit", "items")
    assert one_block == by_id(decontamination.find_leaks(docs, benchmark, block_chars=80), "n_words", "n_hit", "items")
    for i, text in enumerate(texts):
        words, hit, leaked = WORDS.findall(lower(text)), set(), set()
        for item, window in windows:
            for k in range(len(words) - len(window) + 1):
                if words[k : k + len(window)] == window:
                    hit.update(range(k, k + len(window)))
                    leaked |= {str(item)} - {"None"}
        assert one_block[i] == (len(words), len(hit), sorted(leaked))


@pytest.mark.parametrize(("size", "percent"), [(3, 90), (5, 80)])
def test_near_duplicates_match_all_pairs(docs, texts, size, percent):
    sets = []
    for text in texts:
        words = TOKENS.findall(lower(text))
        sets.append({tuple(words[k : k + size]) for k in range(max(len(words) - size + 1, min(len(words), 1)))})
    group = list(range(len(texts)))
    for a in range(len(texts)):
        for b in range(a):
            if sets[a] and 100 * len(sets[a] & sets[b]) >= percent * len(sets[a] | sets[b]):
                old, new = max(group[a], group[b]), min(group[a], group[b])
                group = [new if g == old else g for g in group]
    found = by_id(jaccard_join.near_duplicates(docs, size, percent), "n_shingles", "component_id")
    assert found == {i: (len(s), g) for i, (s, g) in enumerate(zip(sets, group))}


def test_a_common_passage_does_not_join_unrelated_documents(spark):
    """Made-up texts: pairs of near copies, each sharing a third of its words with the next pair."""
    pick = random.Random(5)
    parts = [[f"w{pick.randrange(10**9)}" for _ in range(60)] for _ in range(41)]
    rows = []
    for i in range(40):
        words = parts[i] + [f"w{pick.randrange(10**9)}" for _ in range(60)] + parts[i + 1]
        rows += [(2 * i, " ".join(words)), (2 * i + 1, " ".join(words[:-3]))]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    limit = jaccard_join.Limit(80)
    candidates = jaccard_join.keep(jaccard_join._candidates(docs, 5, limit), "candidates")
    families = jaccard_join._families(jaccard_join._signed(candidates, limit))
    assert max(r["count"] for r in families.groupBy("root").count().collect()) <= 4
    groups = by_id(jaccard_join.near_duplicates(docs), "component_id")
    assert groups == {i: (i - i % 2,) for i in range(80)}


def test_repeated_strings_match_a_plain_count(docs, texts):
    raw = [(t or "").encode() for t in texts]
    seen = Counter(t[k : k + 400] for t in raw for k in range(len(t) - 399))
    found = by_id(repeated_text.remove_repeats(docs), "n_bytes", "n_removed", "kept")
    for i, text in enumerate(raw):
        gone = bytearray(len(text))
        for k in range(len(text) - 399):
            if seen[text[k : k + 400]] > 1:
                gone[k : k + 400] = b"\x01" * 400
        assert found[i] == (len(text), sum(gone), bytes(b for b, g in zip(text, gone) if not g))


def test_language_model_counts_and_probabilities(docs, texts, tmp_path):
    from math import log10

    tokens = [TOKENS.findall(lower(t)) + [None] for t in texts]
    counts = Counter(w for own in tokens for w in own)
    total = sum(counts.values())
    model = ngram_lm.train(docs, str(tmp_path / "lm"))
    assert model[1:] == (total, len(counts))
    found = by_id(ngram_lm.score(docs, str(tmp_path / "lm"), model), "n_tokens", "n_known", "base_score", "score")
    for i, own in enumerate(tokens):
        base = sum(log10((counts[w] + 0.5) / (total + 0.5 * (len(counts) + 1))) for w in own)
        assert found[i][:3] == (len(own), len(own), pytest.approx(base))
        assert found[i][3] <= 0


def test_language_model_backs_off_from_two_words_to_one(docs, texts, tmp_path):
    """Every successor counts, also one seen once; the last text holds pairs and words that were never seen."""
    from math import log10

    def tokens(text):
        return [None, None] + TOKENS.findall(lower(text)) + [None]

    after, words = {}, Counter()
    for text in texts:
        own = tokens(text)
        words.update(own[2:])
        for k in range(2, len(own)):
            for context in (own[k - 1 : k], own[k - 2 : k]):
                after.setdefault(tuple(context), Counter())[own[k]] += 1

    def chance(context, word):
        if not context:
            return (words[word] + 0.5) / (words.total() + 0.5 * (len(words) + 1))
        seen, rest = after.get(tuple(context), Counter()), chance(context[1:], word)
        if not seen:
            return rest
        return (max(seen[word] - 0.5, 0) + 0.5 * len(seen) * rest) / seen.total()

    model = ngram_lm.train(docs, str(tmp_path / "lm"))
    asked = [*texts, "one the never seen alpha beta one"]
    rows = docs.sparkSession.createDataFrame(list(enumerate(asked)), "doc_id long, text string")
    found = by_id(ngram_lm.score(rows, str(tmp_path / "lm"), model), "score")
    for i, text in enumerate(asked):
        own = tokens(text)
        expected = sum(log10(chance(own[k - 2 : k], own[k])) for k in range(2, len(own)))
        # Bytes keep shares and free shares to half a step each.
        assert found[i][0] == pytest.approx(expected, abs=1.5 * ngram_lm.STEP * (len(own) - 2))


def test_languages_are_told_apart(spark):
    known = {"en": "the house that we built on the hill is not small", "de": "das haus auf dem berg ist nicht sehr klein"}
    rows = spark.createDataFrame([(t, k) for k, t in known.items()] + [(None, "en"), ("x", None)], "text string, lang string")
    automata = language_id.learn(rows)
    asked = [(1, "the hill that we built"), (2, "das ist nicht der berg"), (3, "123 !"), (4, None), (5, "")]
    found = by_id(language_id.identify(spark.createDataFrame(asked, "doc_id long, text string"), automata), "lang_pred")
    assert found == {1: ("en",), 2: ("de",), 3: ("und",), 4: ("und",), 5: ("und",)}


def test_only_texts_in_a_learned_language_are_kept(spark):
    """The texts are made up for the test; the last two are letters without a language, and another alphabet."""
    english = "the house that we built on the hill is not small and the people who live there like it very much"
    german = "das haus auf dem berg ist nicht sehr klein und die leute die dort wohnen haben es alle sehr gern"
    texts = [(1, "en", english), (2, "de", german), (3, None, "the people on the hill like the house")]
    texts += [(4, None, "qzxv jkwq vvxz pqjx zzkq wxjv qkzp xvqj kkzx jqwv"), (5, None, "дом на горе не очень маленький")]
    docs = spark.createDataFrame(texts, "doc_id long, lang string, text string")
    kept = by_id(corpus_pipeline.known_language(spark, docs, ""), "lang")
    assert kept == {1: ("en",), 2: ("de",), 3: ("en",)}
    unlabelled = docs.withColumn("lang", F.lit(None).cast("string"))
    assert corpus_pipeline.known_language(spark, unlabelled, "").count() == 5


def test_copies_do_not_fill_the_language_sample(spark):
    """The texts are made up for the test: many copies, and many texts under one heading."""
    heading = "same heading " * 3
    rows = [("copied words only", "en")] * 50 + [(heading + f"{a}{b}{a}{b} " * 20, "de") for a in "xyzq" for b in "klmn"]
    rows += [("another text", "en")]
    automata = language_id.learn(spark.createDataFrame(rows, "text string, lang string"))
    assert language_id.phrases(automata["en"], " another ") == language_id.phrases(automata["en"], " copied ") == 1
    assert any(language_id.phrases(automata["de"], f"{a}{b}{a}{b}") == 1 for a in "xyzq" for b in "klmn")


def test_languages_are_learned_from_all_texts(spark):
    """The texts are made up for the test: each of 300 long ones holds a word of its own, at a place of its own."""
    pick = random.Random(5)
    own = ["".join(pick.choices("bcdfghjk", k=9)) for _ in range(300)]
    rows = [("la " * (2 * i % 120) + word + " la" * (120 - 2 * i % 120), "xx") for i, word in enumerate(own)]
    labelled = spark.createDataFrame(rows, "text string, lang string").repartition(7)
    counted = {bytes(r["word"]).decode(): r["n"] for r in language_id.count_words(labelled).collect()}
    assert counted == {"la": 120 * 300, **dict.fromkeys(own, 1)}
    learned = language_id.learn(labelled)["xx"]
    assert all(language_id.phrases(learned, f" {word} ") == 1 for word in own)
    # Among many more words, those found once do not belong to the language.
    more = labelled.union(spark.createDataFrame([("la " * 100_000, "xx")], labelled.schema))
    learned = language_id.learn(more)["xx"]
    assert all(language_id.phrases(learned, f" {word} ") > 1 for word in own)


def test_licence_expressions_and_notices(spark):
    assert licenses.evaluate("(MIT OR GPL-3.0) AND Apache-2.0") == ({"mit", "gpl-3.0", "apache-2.0"}, 0.2)
    assert licenses.evaluate("GPL-2.0 WITH Classpath-exception-2.0") == ({"gpl-2.0"}, 0.5)
    assert licenses.evaluate("MIT OR") == ({"mit"}, 0.2)
    assert licenses.evaluate("((") == (set(), 0.0)
    rows = [(1, "CC-BY, cc by! Cc\nBy"), (2, "// SPDX-License-Identifier: MIT OR ISC"), (3, None), (4, "accc by")]
    found = by_id(licenses.scan(spark.createDataFrame(rows, "doc_id long, text string")), "n_base", "last_word", "labels")
    assert found == {1: (3, 4, "cc-by"), 2: (0, None, "isc,mit"), 3: (0, None, ""), 4: (0, None, "")}


def test_personal_data_formats(spark):
    """The addresses, numbers and keys are made up for the test."""
    texts = {
        1: "é a@b.c@d.e x_y@z.org_q@r.st",
        2: "1.2.3.4.5.6.7.8 and 256.1.1.1",
        3: "4111 1111 1111 1111 4111 1111 1111 1112",
        4: "+1 (274) 555-9629 +12",
        5: None,
        6: "9" * 20_000,
    }
    df = pii.propose(spark.createDataFrame(list(texts.items()), "doc_id long, text string"))
    found = {i: [(s["kind"], s["start"], s["end"]) for s in spans] for i, (spans,) in by_id(df, "_base").items()}
    assert found == {
        1: [("email", 2, 7), ("email", 12, 21), ("email", 21, 28)],
        2: [("ip", 0, 7), ("ip", 8, 15)],
        3: [],
        4: [("phone", 0, 17)],
        5: [],
        6: [],
    }
    redacted = by_id(pii.redact(df.withColumn("spans", df["_base"])), "text")
    assert redacted[4] == ("[PHONE] +12",) and redacted[5] == (None,)


def test_few_secrets_are_learned_and_found(spark):
    """The keys and the proposals are made up for the test."""
    docs = spark.createDataFrame([(1, "password = a1b2c3d4e5f6g7"), (2, "nothing here")], "doc_id long, text string")
    found = by_id(pii.find_personal_data(docs), "spans")
    assert [(s["kind"], s["start"], s["end"]) for s in found[1][0]] == [("secret", 0, 25)] and found[2] == ([],)
    rows = [([float(k), 0.0, 0.0, 0.0, 0.0, 0.0, 0.0], 0) for k in range(2000)]
    rows += [([20.0, 0.5, 0.0, 0.5, 9.0, 1.0, 1.0], 1)] * 3
    proposals = spark.createDataFrame(rows, "features array<double>, label int")
    assert pii.train(proposals) is not None


def test_all_proposals_are_learned_from(spark, monkeypatch):
    """The proposals are made up for the test."""
    learned = []
    fit = pii.GBTClassifier.fit
    monkeypatch.setattr(pii.GBTClassifier, "fit", lambda self, rows: learned.append(rows.count()) or fit(self, rows))
    rows = spark.range(90_000).selectExpr("array(double(id), 0D, 0D, 0D, 0D, 0D, double(id % 3 = 0)) AS features", "int(id % 3 = 0) AS label")
    assert pii.train(rows) is not None
    assert 44_000 < learned[0] < 46_000  # one half; the other sets the threshold


def test_redaction_removes_all_of_overlapping_spans(spark):
    """The number and the address are made up for the test."""
    df = spark.createDataFrame([(1, "Call +1 (274) 555-9629jo.doe@example.org now")], "doc_id long, text string")
    df = pii.propose(df)
    assert by_id(pii.redact(df, spans="_base"), "text") == {1: ("Call [PHONE] now",)}


def test_assigned_values_need_no_digit(spark):
    """The password is made up for the test."""
    df = pii.propose(spark.createDataFrame([(1, "my password = correcthorsebat")], "doc_id long, text string"))
    assert [(s["start"], s["end"], s["label"]) for s in by_id(df, "_more")[1][0]] == [(3, 29, 1)]


def test_quality_counts(docs, texts):
    found = by_id(quality_rules.apply_rules(docs), "n_words", "n_dup_lines", "n_repeat_words", "base_failed")
    for i, text in enumerate(texts):
        words = TOKENS.findall(text or "")
        windows = Counter(zip(words, words[1:], words[2:]))
        repeated = {k + d for k in range(len(words) - 2) if windows[tuple(words[k : k + 3])] > 1 for d in range(3)}
        lines = [line for line in (text or "").split("\n") if TOKENS.search(line)]
        failed = len(words) < 50 or 2 * len(repeated) > len(words)
        assert found[i] == (len(words), len(lines) - len(set(lines)), len(repeated), failed)


def test_empty_tables(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id long, text string, lang string")
    model = ngram_lm.train(empty, str(tmp_path / "lm"))
    assert ngram_lm.score(empty, str(tmp_path / "lm"), model).count() == 0
    assert jaccard_join.near_duplicates(empty).count() == 0
    assert repeated_text.remove_repeats(empty).count() == 0
    assert pii.find_personal_data(empty).count() == 0
    assert quality_rules.apply_rules(empty).count() == 0
    assert language_id.identify(empty, language_id.learn(empty)).count() == 0
    assert decontamination.find_leaks(empty, empty.withColumnRenamed("doc_id", "item_id")).count() == 0
