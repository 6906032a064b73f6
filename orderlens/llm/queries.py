"""Queries that apply the corpus operators to a folder of tables."""

from __future__ import annotations

import os

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from ..session import new_job_folder
from . import byte_bpe, decontamination, jaccard_join, language_id, lexical_search, licenses, mixture_shards, ngram_lm, pii, quality_rules, repeated_text, token_alignment, token_files


def _table(spark: SparkSession, path: str, name: str) -> DataFrame:
    return spark.read.parquet(f"{path}/{name}.parquet")


def _tokenizer_file(name: str) -> str:
    return os.path.join(os.environ["TOKENIZER_DIR"], name)


def byte_bpe_round_trip(spark: SparkSession, path: str) -> DataFrame:
    """Encode every document, decode the ids, and return digests of both."""
    ranks = byte_bpe.read_ranks(_tokenizer_file("byte_bpe_50k.tiktoken"))
    ids = byte_bpe.encode(_table(spark, path, "documents").select("doc_id", "text"), ranks)
    return byte_bpe.decode(ids, ranks).select(
        "doc_id",
        F.size("ids").cast("long").alias("n_tokens"),
        F.sha2(F.array_join(F.col("ids").cast("array<string>"), " ").cast("binary"), 256).alias("ids_sha256"),
        F.sha2("decoded", 256).alias("decoded_sha256"),
    )


def token_file_documents(spark: SparkSession, path: str) -> DataFrame:
    """Write all documents as token files and return what the files hold of each."""
    with open(_tokenizer_file("word_bpe_49k.json"), encoding="utf-8") as source:
        definition = source.read()
    folder = new_job_folder(spark, "token_files")
    shards = token_files.write_token_files(_table(spark, path, "documents"), folder, definition, end_id=1)
    return token_files.read_token_files(spark, folder, shards).select(
        "doc_id", "start", "n_tokens", F.crc32("ids").alias("ids_crc32")
    )


def benchmark_leaks(spark: SparkSession, path: str) -> DataFrame:
    """Every document with what it holds of the benchmark's ten-word windows."""
    docs = _table(spark, path, "documents").select("doc_id", "text")
    return decontamination.find_leaks(docs, _table(spark, path, "benchmark"), size=10).select(
        "doc_id",
        "n_words",
        "n_hit",
        F.size("items").cast("long").alias("n_items"),
        F.sha2(F.array_join("items", ",").cast("binary"), 256).alias("items_sha256"),
        (F.col("n_hit") > 0).alias("contaminated"),
        "longest",
    )


def license_scan(spark: SparkSession, path: str) -> DataFrame:
    """Licence notices, tags and their restriction in every document."""
    return licenses.scan(_table(spark, path, "documents").select("doc_id", "text")).drop("text")


def document_languages(spark: SparkSession, path: str) -> DataFrame:
    """The language of every document, learned from labelled documents outside the held-out quarter."""
    docs = _table(spark, path, "documents")
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 4 == 2
    automata = language_id.learn(docs.where(~held_out))
    rows = docs.select("doc_id", "text", held_out.alias("held_out"))
    return language_id.identify(rows, automata).select("doc_id", "held_out", "lang_pred", "score")


def document_quality(spark: SparkSession, path: str) -> DataFrame:
    """The quality counts of every document and whether it is kept."""
    docs = _table(spark, path, "documents").select("doc_id", "lang", "text")
    return quality_rules.apply_rules(docs).drop("lang")


def personal_data(spark: SparkSession, path: str) -> DataFrame:
    """The personal data in every document: counts per kind, and all places."""
    found = pii.find_personal_data(_table(spark, path, "documents").select("doc_id", "text")).drop("text")

    def listed(spans: Column) -> Column:
        return F.array_join(F.transform(spans, lambda s: F.concat_ws(":", s["kind"], s["start"], s["end"])), ",")

    def of(kind: str) -> Column:
        return F.size(F.filter("spans", lambda s: s["kind"] == kind)).cast("long").alias(f"n_{kind}")

    base = F.filter("spans", lambda s: s["kind"].isin(*pii.KINDS))
    return found.select(
        "doc_id",
        *map(of, pii.KINDS),
        F.sha2(listed(base).cast("binary"), 256).alias("base_sha256"),
        listed(F.col("spans")).alias("spans"),
    )


def near_duplicate_groups(spark: SparkSession, path: str) -> DataFrame:
    """The group of every document among those that share 90% of their three-word shingles."""
    return jaccard_join.near_duplicates(_table(spark, path, "documents"), size=3, percent=90)


def language_model_scores(spark: SparkSession, path: str) -> DataFrame:
    """The probability of every document under a model of four fifths of them."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 5 == 1
    docs = _table(spark, path, "documents").select("doc_id", "text", F.coalesce(held_out, F.lit(False)).alias("held_out"))
    folder = new_job_folder(spark, "language_model")
    model = ngram_lm.train(docs.where("NOT held_out"), folder)
    return ngram_lm.score(docs, folder, model).select(
        "doc_id", "held_out", "n_tokens", "n_known", F.lit(model[1]).cast("long").alias("train_tokens"), "base_score", "score"
    )


def repeated_passages(spark: SparkSession, path: str) -> DataFrame:
    """What remains of every document without the 400-byte strings that occur more than once."""
    docs = _table(spark, path, "documents").select("doc_id", "text")
    return repeated_text.remove_repeats(docs, length=400).select(
        "doc_id",
        "n_bytes",
        "n_removed",
        "n_spans",
        F.sha2("kept", 256).alias("kept_sha256"),
        (F.col("n_removed") > 0).alias("has_repeats"),
    )


def document_shards(spark: SparkSession, path: str) -> DataFrame:
    """Deal all documents into eight shards of equal row counts, each with the mixture of all sources."""
    text = F.coalesce("text", F.lit("")).cast("binary")
    docs = _table(spark, path, "documents").select(
        "doc_id", "source", (F.octet_length(text) + 1).cast("long").alias("size"), F.crc32(text).alias("text_crc32")
    )
    return mixture_shards.interleave(docs, n_shards=8).select(
        "doc_id",
        "size",
        "text_crc32",
        F.lit("rows").alias("law"),
        "shard",
        "slot",
        F.lit(None).cast("int").alias("grown_shard"),
        "source",
    )


def aligned_tokenizers(spark: SparkSession, path: str) -> DataFrame:
    """Align byte-level and SentencePiece tokens in every document, and count the linked ids over all of them."""
    with open(_tokenizer_file("byte_bpe_50k.json"), encoding="utf-8") as a, open(_tokenizer_file("piece_bpe_32k.model"), "rb") as b:
        definition, model = a.read(), b.read()
    docs = _table(spark, path, "documents").select("doc_id", "text")
    aligned = token_alignment.align_tokens(docs, definition, model)
    digest = F.when(F.col("groups") == "", "").otherwise(F.sha2(F.col("groups").cast("binary"), 256))
    return token_alignment.count_links(aligned.withColumn("groups_sha256", digest).drop("groups")).select(
        "doc_id", "n_a", "n_b", "n_groups", "n_links", "n_best", "count_sum", "groups_sha256"
    )


def benchmark_search(spark: SparkSession, path: str) -> DataFrame:
    """The fifty best documents for every benchmark item, by the terms they share."""
    return lexical_search.rank_documents(_table(spark, path, "documents"), _table(spark, path, "benchmark"), k=50)
