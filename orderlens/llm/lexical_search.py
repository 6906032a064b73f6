"""Ranked lexical search of a set of items in all documents.

Each task indexes its documents: the posting list of a term is clustered into
blocks of similar documents, and a block's summary holds the highest impact of
every term in it. A block is skipped only if its summary shows that none of
its documents can enter an item's best ones, so results are exact.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from math import floor, log

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .tasks import keep
from .text import ALNUM, LOWER, chunks, hash_words, ranges, split_words

#: Text of items searched at once; more items are searched in several passes.
BLOCK_CHARS = 1_000_000
#: Postings indexed at once in a task.
POSTINGS = 2_000_000
#: Kinds of similar documents, by which posting lists are cut into blocks.
KINDS = 32
#: A list of fewer documents needs no blocks.
SHORT_LIST = 32
#: Stands for a null document id, which comes before all others.
NO_ID = np.iinfo(np.int64).min


def terms_of(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Hashes of the terms of texts, and where each text's terms begin."""
    words = split_words(LOWER[data], offsets, ALNUM)
    return hash_words(words), words.first


@dataclass
class Postings:
    """Documents with the impacts of their terms: ``first[d] : first[d + 1]`` are those of document d."""

    ids: np.ndarray
    first: np.ndarray
    terms: np.ndarray
    impacts: np.ndarray

    def of(self, docs: np.ndarray) -> Postings:
        sizes = (self.first[1:] - self.first[:-1])[docs]
        at = ranges(self.first[docs], sizes)
        return Postings(self.ids[docs], np.append(0, np.cumsum(sizes)), self.terms[at], self.impacts[at])

    def sums(self, values: np.ndarray) -> np.ndarray:
        """Sum values of postings by document; every document has a posting."""
        return np.add.reduceat(values, self.first[:-1], axis=0)


def cluster(own: Postings, n_terms: int) -> np.ndarray:
    """Deal documents into kinds: each joins the one of some spread documents that is most like it."""
    n = len(own.ids)
    n_kinds = min(KINDS, n)
    centres = own.of(np.arange(n_kinds) * n // n_kinds)
    impacts = np.zeros((n_terms, n_kinds), np.float32)
    impacts[centres.terms, np.repeat(np.arange(n_kinds), np.diff(centres.first))] = centres.impacts
    impacts /= np.maximum(np.sqrt((impacts**2).sum(0)), 1)
    kinds = [np.zeros(0, np.int64)]
    for at in range(0, n, 1024):
        part = own.of(np.arange(at, min(at + 1024, n)))
        kinds.append(part.sums(impacts[part.terms] * part.impacts[:, None].astype(np.float32)).argmax(1))
    return np.concatenate(kinds)


class Best:
    """The best documents of one item so far."""

    def __init__(self, terms: np.ndarray, k: int):
        self.terms, self.k = terms, k  # the terms with the highest weights come first
        self.ids, self.scores = np.zeros(0, np.int64), np.zeros(0, np.int64)

    @property
    def least(self) -> int:
        """The lowest score that can still matter; an equal one does if its id is lower."""
        return int(self.scores[-1]) if len(self.scores) == self.k else 1

    def add(self, ids: np.ndarray, scores: np.ndarray) -> None:
        ids, scores = np.append(self.ids, ids), np.append(self.scores, scores)
        order = np.lexsort((ids, -scores))[: self.k]
        self.ids, self.scores = ids[order], scores[order]


def search(postings: Postings, items: list[Best], askers: dict[int, list[tuple[int, int]]], n_terms: int) -> None:
    """Improve the items' best documents by those in ``postings``.

    Terms are numbered by weight, the highest first. ``askers`` leads from
    each term, in this order, to the items that ask for it, with its place in
    the item. When an item comes to a term, the documents that hold one of its
    earlier terms are settled: they were scored or ruled out. So only the
    terms from there on count towards a bound, and a summary needs no others.
    """
    order = np.argsort(postings.terms, kind="stable")
    edges = np.searchsorted(postings.terms[order], np.arange(n_terms + 1))
    docs = np.repeat(np.arange(len(postings.ids)), np.diff(postings.first))[order]
    highest = np.maximum.reduceat(np.append(postings.impacts[order], 0), edges[:-1]) * (np.diff(edges) > 0)
    bounds = [np.cumsum(highest[item.terms][::-1])[::-1] for item in items]
    kinds = cluster(postings, n_terms)
    summary = np.zeros((KINDS, n_terms), np.int64)
    role = np.zeros(n_terms, np.int64)
    for term, asking in askers.items():
        held = docs[edges[term] : edges[term + 1]]
        asking = [(i, at) for i, at in asking if len(held) and bounds[i][at] >= items[i].least]
        if not asking:
            continue
        long = len(held) > SHORT_LIST
        if long:
            own = order[edges[term] : edges[term + 1]]  # postings of a document are sorted by term
            rest = postings.first[held + 1] - own
            at = ranges(own, rest)
            cells = np.repeat(kinds[held] * n_terms, rest) + postings.terms[at]
            np.maximum.at(summary.ravel(), cells, postings.impacts[at])
        for i, at in asking:
            item = items[i]
            some = held
            if long:
                open_ = summary[:, item.terms[at:]].sum(1) >= item.least
                some = held[open_[kinds[held]]]
            if not len(some):
                continue
            found = postings.of(some)
            role[item.terms[:at]], role[item.terms[at:]] = 1 << 40, 1
            roles = role[found.terms]
            role[item.terms] = 0
            scores = found.sums(found.impacts * (roles == 1))
            new = (found.sums(roles) < 1 << 40) & (scores >= item.least)  # the others hold an earlier term
            if new.any():
                item.add(found.ids[new], scores[new])
        if long:
            summary.ravel()[cells] = 0


def _index(docs: DataFrame, vocabulary: np.ndarray) -> DataFrame:
    """Per document with a term: doc_id, the number of its terms, and the vocabulary's terms with their frequencies."""
    shared = docs.sparkSession.sparkContext.broadcast(vocabulary)

    def count(batches):
        vocabulary = shared.value
        for batch in batches:
            for row, data, offsets in chunks(batch.column(1)):
                hashes, first = terms_of(data, offsets)
                near = np.minimum(np.searchsorted(vocabulary, hashes), len(vocabulary) - 1)
                known = vocabulary[near] == hashes
                doc = np.repeat(np.arange(len(first) - 1), np.diff(first))[known]
                keys, times = np.unique((doc << 32) | near[known], return_counts=True)
                ends = pa.array(np.searchsorted(keys, np.arange(len(first)) << 32).astype(np.int32))
                values = [pa.array(v.astype(np.int32)) for v in (keys & 0xFFFFFFFF, times)]
                lists = [pa.ListArray.from_arrays(ends, v) for v in values]
                ids = batch.column(0).slice(row, len(first) - 1)
                columns = [ids, pa.array(np.diff(first)), *lists]
                yield pa.RecordBatch.from_arrays(columns, ["doc_id", "n", "terms", "times"])

    fields = "doc_id long, n long, terms array<int>, times array<int>"
    return keep(docs.mapInArrow(count, fields).where("n > 0"), "term_index")


def _collections(batches: Iterator[pa.RecordBatch], weights: np.ndarray, number: np.ndarray) -> Iterator[Postings]:
    """Rows of the index, gathered into pieces of some :data:`POSTINGS`, with terms by their ``number``."""

    def whole() -> Postings:
        ids, lengths, sizes, terms, times = (np.concatenate(own) for own in zip(*parts))
        impacts = weights[terms] * ((1_000_000_000 * times) // (1000 * times + 20 * np.repeat(lengths, sizes)))
        order = np.argsort((np.repeat(np.arange(len(ids)), sizes) << 32) | number[terms])
        return Postings(ids, np.append(0, np.cumsum(sizes)), number[terms][order], impacts[order])

    parts, size = [], 0
    for batch in batches:
        ids, lengths, terms, times = batch.columns
        sizes = np.diff(terms.offsets.to_numpy())
        flat = [c.flatten().to_numpy().astype(np.int64) for c in (terms, times)]
        parts.append((ids.fill_null(NO_ID).to_numpy(), lengths.to_numpy(), sizes, *flat))
        size += len(flat[0])
        if size >= POSTINGS:
            yield whole()
            parts, size = [], 0
    if size:
        yield whole()


def _search_block(docs: DataFrame, texts: list[str | None], k: int) -> DataFrame:
    """The best documents of some items, by their places in ``texts``: columns item, rank, doc_id, score."""
    spark = docs.sparkSession
    found = [terms_of(data, offsets) for _, data, offsets in chunks(pa.array(texts, pa.string()))]
    own_terms = [np.unique(hashes[a:b]) for hashes, first in found for a, b in zip(first[:-1], first[1:])]
    vocabulary = np.unique(np.concatenate([np.zeros(1, np.uint64), *own_terms]))
    index = _index(docs, vocabulary)
    n_docs, n_terms = index.agg(F.count("*"), F.coalesce(F.sum("n"), F.lit(0))).first()
    held = np.zeros(len(vocabulary), np.int64)
    for term, n in index.select(F.explode("terms").alias("term")).groupBy("term").count().collect():
        held[term] = n
    weights = np.array([floor(1000 * log((2 * n_docs + 2) / (2 * n + 1))) for n in held.tolist()], np.int64)

    by_weight = np.argsort(-weights, kind="stable")
    number = np.argsort(by_weight)  # of each term, the highest weight first
    items = [np.sort(number[np.searchsorted(vocabulary, own)]) for own in own_terms]
    asked: dict[int, list[tuple[int, int]]] = {t: [] for t in range(len(vocabulary))}
    for i, own in enumerate(items):
        for at, term in enumerate(own.tolist()):
            asked[term].append((i, at))
    shared = spark.sparkContext.broadcast((weights, number, items, {t: own for t, own in asked.items() if own}))

    def run(batches):
        weights, number, items, askers = shared.value
        best = [Best(own, k) for own in items]
        for postings in _collections(batches, weights, number):
            search(postings, best, askers, len(weights))
        numbers = np.repeat(np.arange(len(best)), [len(b.ids) for b in best])
        ids, scores = (np.concatenate([np.zeros(0, np.int64), *[getattr(b, c) for b in best]]) for c in ("ids", "scores"))
        yield pa.RecordBatch.from_arrays([pa.array(numbers), pa.array(ids, mask=ids == NO_ID), pa.array(scores)], names)

    names = ["item", "doc_id", "score"]
    # A decimal, as the product can exceed 64 bits.
    length = F.expr(f"50 + (cast(n as decimal(20)) * {50 * n_docs}BD) div {max(n_terms, 1)}BD")
    rows = index.where(F.size("terms") > 0).select("doc_id", length.alias("n"), "terms", "times")
    rank = F.row_number().over(Window.partitionBy("item").orderBy(F.col("score").desc(), "doc_id"))
    return rows.mapInArrow(run, "item long, doc_id long, score long").withColumn("rank", rank).where(F.col("rank") <= k)


def rank_documents(docs: DataFrame, items: DataFrame, k: int = 50, block_chars: int = BLOCK_CHARS) -> DataFrame:
    """The ``k`` best documents for each item: item_id, rank (from 1), doc_id and score.

    ``docs`` has ``doc_id`` and ``text``, ``items`` has ``item_id`` and
    ``text``; other columns are ignored. Terms are runs of digits, letters and
    non-ASCII characters, with A-Z in lower case. A document's score adds up,
    over the item's distinct terms, a weight that falls with the number of
    documents holding the term, times a share that rises with its frequency in
    the document and falls with the document's length. Equal scores are ranked
    by ``doc_id``, null first. Documents that share no term with an item are
    not listed, so null and empty texts never are, nor do they find anything.
    Repeated rows are each ranked, and every row of ``items`` is an item of
    its own.
    """
    spark = docs.sparkSession
    docs, items = docs.select("doc_id", "text"), items.select("item_id", "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // block_chars + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    schema = T.StructType([T.StructField("item", T.LongType()), items.schema["item_id"]])
    out = None
    for b in range(blocks):
        rows = items.where(block == b).collect()  # at most about ``block_chars`` characters
        ids = spark.createDataFrame([(i, r["item_id"]) for i, r in enumerate(rows)], schema)
        found = _search_block(docs, [r["text"] for r in rows], k).join(F.broadcast(ids), "item")
        found = found.select("item_id", "rank", "doc_id", "score")
        out = found if out is None else out.union(found)
    return out
