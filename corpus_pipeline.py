"""From raw documents to token ids: the stages of the training corpus.

Every stage takes (spark, docs, path) and works on what the stage before it
kept. ``path`` is the folder of tables, for those that a stage compares with.
A folder of Parquet files in the shared folder lies between two stages.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from orderlens.llm import byte_bpe, decontamination, jaccard_join, language_id, pii
from orderlens.llm.tasks import keep


def known_language(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Label documents with the language found in them; drop those in none of the learned languages.

    All documents stay as they are when there are no labels to learn from.
    """
    automata = language_id.learn(docs)
    if not automata:
        return docs
    found = language_id.identify(docs.withColumn("_text", F.col("text")), automata, text="_text")
    return found.where("is_known").withColumn("lang", F.col("lang_pred")).select(docs.columns)


def one_of_each_group(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Keep the document with the smallest id of each group of near duplicates."""
    groups = jaccard_join.near_duplicates(docs, size=5, percent=80)
    first = groups.where(F.col("doc_id").eqNullSafe(F.col("component_id"))).select(F.col("doc_id").alias("_id"))
    return docs.join(first, F.col("doc_id").eqNullSafe(F.col("_id")), "left_semi")


def without_benchmark(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Drop documents that hold ten consecutive words of a benchmark item."""
    benchmark = spark.read.parquet(f"{path}/benchmark.parquet")
    return decontamination.find_leaks(docs, benchmark).where("n_hit = 0").select(docs.columns)


def without_personal_data(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """Put placeholders in place of personal data."""
    clean = pii.redact(pii.find_personal_data(docs))
    return clean.withColumn("n_chars", F.length("text").cast("long")).select(docs.columns)


def as_token_ids(spark: SparkSession, docs: DataFrame, path: str) -> DataFrame:
    """The byte-level BPE ids of each text, in place of the text."""
    ranks = byte_bpe.read_ranks(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.tiktoken"))
    return byte_bpe.encode(docs, ranks).withColumn("n_tokens", F.size("ids").cast("long"))


STAGES = [
    ("language identification", known_language),
    ("near duplicates", one_of_each_group),
    ("benchmark decontamination", without_benchmark),
    ("personal data", without_personal_data),
    ("token ids", as_token_ids),
]


def run(spark: SparkSession, path: str) -> DataFrame:
    """Apply all stages to the documents of a folder of tables."""
    docs = spark.read.parquet(f"{path}/documents.parquet")
    for name, stage in STAGES:
        docs = keep(stage(spark, docs, path), name.replace(" ", "_"))
    return docs
