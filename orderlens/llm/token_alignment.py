"""Which token ids of two tokenizers stand for the same text.

Both tokenizers cut a text into byte ranges. Where two of these ranges end at
the same byte, both sequences are cut; what lies between two such cuts is a
group, in which every token of one side is linked with every token of the
other. Links are then counted over the documents of the whole corpus.
"""

from __future__ import annotations

import json
import uuid
from itertools import chain

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F
from pyspark.sql import types as T

from .byte_bpe import SPLIT_PATTERN, bytes_of
from .tasks import add_columns, keep
from .text import by_document, chunks, ranges, segments

#: Text whose links are later looked up together.
CHUNK_BYTES = 4_000_000
#: Text aligned at once in a task, which bounds its memory.
PIECE_BYTES = 1_500_000
#: Distinct segments that a tokenizer gets at once.
ENCODED_AT_ONCE = 5_000


def byte_level_tokens(definition: str) -> list[bytes]:
    """The bytes of every id in a byte-level BPE tokenizer's JSON text; special tokens have none."""
    read = json.loads(definition)
    special = {token["content"] for token in read["added_tokens"]}
    names = read["model"]["vocab"]
    tokens = [b""] * (max(names.values()) + 1)
    for name in names.keys() - special:
        tokens[names[name]] = bytes_of(name)
    return tokens


def piece_tokens(model) -> list[bytes]:
    """The bytes of every id of a SentencePiece model, with its mark for a space as a space."""
    pieces = map(model.id_to_piece, range(model.get_piece_size()))
    return [
        bytes([int(piece[3:5], 16)]) if model.is_byte(i) else piece.replace("▁", " ").encode()
        for i, piece in enumerate(pieces)
    ]


class Vocabulary:
    """The bytes of all ids in one array, to spell out many ids at once."""

    def __init__(self, tokens: list[bytes]):
        self.sizes = np.fromiter(map(len, tokens), np.int64, len(tokens))
        self.starts = np.cumsum(self.sizes) - self.sizes
        self.data = np.frombuffer(b"".join(tokens), np.uint8)

    def spell(self, ids: np.ndarray) -> np.ndarray:
        return self.data[ranges(self.starts[ids], self.sizes[ids])]


def align(sizes_a: np.ndarray, sizes_b: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Where two token sequences of the same bytes end together: how many tokens of each lie in front."""
    ends_a = {end: i for i, end in enumerate(np.cumsum(sizes_a).tolist(), 1)}
    ends_b = {end: i for i, end in enumerate(np.cumsum(sizes_b).tolist(), 1)}
    shared = sorted(ends_a.keys() & ends_b.keys())
    cuts = ([ends[end] for end in shared] for ends in (ends_a, ends_b))
    return tuple(np.array(own, np.int64) for own in cuts)


class Segments:
    """Aligns distinct text segments, each beginning with a space."""

    def __init__(self, definition: str, model: bytes):
        from sentencepiece import SentencePieceProcessor
        from tiktoken import Encoding

        tokens = byte_level_tokens(definition)
        ranks = {token: i for i, token in enumerate(tokens) if token}  # ids follow the order of merges
        self.bpe = Encoding("segments", pat_str=SPLIT_PATTERN, mergeable_ranks=ranks, special_tokens={})
        self.model = model = SentencePieceProcessor(model_proto=model)
        self.a, self.b = Vocabulary(tokens), Vocabulary(piece_tokens(model))
        self.space = [model.piece_to_id("▁")]
        self.width = max(len(self.a.sizes), len(self.b.sizes))
        self.names = [f"{i}{sign}" for sign in ",|;\n" for i in range(self.width)]

    def encode(self, texts: list[bytes]) -> list[tuple[np.ndarray, np.ndarray]]:
        """The ids of all texts in one array and the number of ids of each, for both tokenizers."""
        plain = [t.decode() for t in texts]
        ids_a = list(map(self.bpe.encode_ordinary, plain))
        # The model puts the first space in front by itself, but not before nothing.
        ids_b = [own or self.space for own in self.model.encode([t[1:] for t in plain], num_threads=1)]
        counts = [np.fromiter(map(len, ids), np.int64, len(ids)) for ids in (ids_a, ids_b)]
        return [(np.fromiter(chain.from_iterable(ids), np.int64, int(n.sum())), n) for ids, n in zip((ids_a, ids_b), counts)]

    def __call__(self, texts: list[bytes]) -> tuple[list[str], np.ndarray, np.ndarray]:
        """Per segment its groups as text; (n_a, n_b, n_groups, n_links, differs); and the links of all."""
        names, counts, links = [], [np.zeros((0, 5), np.int64)], [np.zeros(0, np.int64)]
        for at in range(0, len(texts), ENCODED_AT_ONCE):
            for out, own in zip((names, counts, links), self.group(texts[at : at + ENCODED_AT_ONCE])):
                out += own
        return names, np.concatenate(counts), np.concatenate(links)

    def group(self, texts: list[bytes]) -> tuple[list[str], list[np.ndarray], list[np.ndarray]]:
        (a, n_a), (b, n_b) = self.encode(texts)
        sizes = np.fromiter(map(len, texts), np.int64, len(texts))
        differs = np.zeros(len(texts), bool)
        for ids, n, of in ((a, n_a, self.a), (b, n_b, self.b)):
            differs |= np.add.reduceat(of.sizes[ids], np.cumsum(n) - n) != sizes
        if differs.any():  # these take part as empty, so that all others lie at the same bytes
            use = ~differs
            a, b = a[np.repeat(use, n_a)], b[np.repeat(use, n_b)]
            n_a, n_b, sizes = n_a * use, n_b * use, sizes * use
        raw = np.frombuffer(b"".join([t for t, size in zip(texts, sizes) if size]), np.uint8)
        unlike = (self.a.spell(a) != raw) | (self.b.spell(b) != raw)
        differs |= by_document(unlike, np.append(0, np.cumsum(sizes))) > 0

        cuts_a, cuts_b = align(self.a.sizes[a], self.b.sizes[b])
        size_a, size_b = np.diff(cuts_a, prepend=0), np.diff(cuts_b, prepend=0)
        groups = np.searchsorted(cuts_a, np.append(0, np.cumsum(n_a)), side="right")  # those of each segment end here
        n_links = size_a * size_b
        left = np.repeat(a, np.repeat(size_b, size_a))
        right = b[ranges(np.repeat(cuts_b - size_b, size_a), np.repeat(size_b, size_a))]

        # Each group is written as its ids of both sides; the sign behind the last one ends the side.
        total = np.cumsum(size_a + size_b)
        text = np.empty(len(a) + len(b), np.int64)
        text[ranges(total - size_a - size_b, size_a)] = a
        text[ranges(total - size_b, size_b)] = b
        text[total - size_b - 1] += self.width
        text[total - 1] += 2 * self.width
        last = groups[1:][n_a > 0] - 1
        text[total[last] - 1] += self.width
        written = iter("".join(map(self.names.__getitem__, text.tolist())).split("\n"))
        names = [next(written) if n else "" for n in n_a.tolist()]
        return names, [np.stack([n_a, n_b, np.diff(groups), by_document(n_links, groups), differs], 1)], [left << 32 | right]


def align_tokens(df: DataFrame, definition: str, model: bytes, text: str = "text") -> DataFrame:
    """Replace column ``text`` by the alignment of both tokenizers' ids on each whole text.

    ``definition`` is the JSON text of a byte-level BPE tokenizer that splits
    texts by :data:`SPLIT_PATTERN` and numbers tokens as they are merged, ``model`` a
    SentencePiece BPE model that puts a space in front of a text; the first
    tokenizer gets this space too. New columns: ``n_a``, ``n_b``, ``n_groups``;
    ``groups``, as in ``a1,a2|b1;a3|b2,b3``; ``links``, the linked ids of every
    group, the first in the upper 32 bits and the second in the lower; and
    ``chunk``, a number shared by texts that were read together. Null and
    empty texts have no tokens, nor have texts that one of the tokenizers does
    not reproduce byte by byte. Repeated rows are aligned alike. Other columns
    stay, but one with a new column's name is replaced.

    No token of either kind runs over a space that follows another sign, so
    texts are cut there, and each distinct segment of a piece is encoded once.
    """
    shared = df.sparkSession.sparkContext.broadcast((definition, model))
    at = df.columns.index(text)

    def start():
        align_segments = Segments(*shared.value)

        def compute(batch: pa.RecordBatch):
            texts = batch.column(at).cast(pa.large_string()).fill_null("")
            space = pc.if_else(pc.equal(texts, ""), "", " ").cast(pa.large_string())
            columns, chunk = [], uuid.uuid4().int >> 65
            nothing = pa.scalar("", pa.large_string())
            for _, data, offsets in chunks(pc.binary_join_element_wise(space, texts, nothing), PIECE_BYTES):
                bounds, _ = segments(data, offsets)
                inside = bounds[bounds < len(data)]
                inside = inside[data[inside] == 32]
                bounds = np.append(inside, len(data))
                first = np.searchsorted(bounds, offsets)
                buffers = [None, pa.py_buffer(bounds), pa.py_buffer(np.ascontiguousarray(data))]
                column = pa.Array.from_buffers(pa.large_binary(), len(inside), buffers).dictionary_encode()
                names, counts, links = align_segments(column.dictionary.to_pylist())
                codes = column.indices.to_numpy()
                n_a, n_b, n_groups, n_links, differs = (by_document(c, first) for c in counts[codes].T)
                right = differs == 0
                use = np.repeat(right, np.diff(first))
                size = counts[codes, 3] * use
                shift = (np.cumsum(counts[:, 3]) - counts[:, 3])[codes] - (np.cumsum(size) - size)
                ends = np.append(0, np.cumsum(n_links * right))
                own_links = links[np.arange(ends[-1]) + np.repeat(shift, size)]
                groups = [
                    ";".join([names[c] for c in codes[a:b].tolist()]) if ok else ""
                    for a, b, ok in zip(first[:-1], first[1:], right)
                ]
                columns.append(
                    [
                        *[pa.array(n * right) for n in (n_a, n_b, n_groups)],
                        pa.array(groups, pa.string()),
                        pa.ListArray.from_arrays(pa.array(ends.astype(np.int32)), pa.array(own_links)),
                        pa.array(np.full(len(groups), chunk)),
                    ]
                )
            return [pa.concat_arrays(own) for own in zip(*columns)]

        return compute

    fields = "n_a long, n_b long, n_groups long, groups string, links array<long>, chunk long"
    return add_columns(df, fields, start, drop=[text], cut=(at, CHUNK_BYTES))


def count_links(aligned: DataFrame) -> DataFrame:
    """Replace the links of each document by what the whole corpus says of them.

    A link's count is the number of documents that hold it. New columns:
    ``n_links``; ``n_best``, the links whose count is the highest of their
    first id, ties included; ``count_sum``, the sum of all counts. Needs the
    columns ``links`` and ``chunk`` of :func:`align_tokens`; others stay.

    Documents are looked at by chunk, and each chunk gets the counts of its
    own distinct links alone, so neither a frequent link nor the table of all
    counts has to fit into one task.
    """
    aligned = keep(aligned, "aligned_tokens")
    held = aligned.select("chunk", F.explode(F.array_distinct("links")).alias("link"))
    asked = keep(held.groupBy("chunk", "link").agg(F.count("*").alias("n")), "links_by_chunk")
    highest = F.max("n").over(Window.partitionBy(F.shiftright("link", 32)))
    counts = asked.groupBy("link").agg(F.sum("n").alias("n")).select("link", "n", (F.col("n") == highest).alias("best"))
    answers = asked.select("chunk", "link").join(counts, "link")

    # Ids of usual vocabularies fit into 32 bits together, which halves what is shuffled.
    first, second = F.shiftright("link", 32), F.col("link").bitwiseAND(0xFFFFFFFF)
    highest_ids = asked.agg(F.coalesce(F.max(first), F.lit(0)), F.coalesce(F.max(second), F.lit(0))).first()
    width = highest_ids[1] + 1
    kind = "int" if (highest_ids[0] + 1) * width < 1 << 31 else "long"

    def short(link: Column) -> Column:
        return (F.shiftright(link, 32) * width + link.bitwiseAND(0xFFFFFFFF)).cast(kind)

    answers = answers.withColumn("link", short(F.col("link")))
    aligned = aligned.withColumn("links", F.transform("links", short))

    new = ["n_links", "n_best", "count_sum"]
    rest = [f for f in aligned.schema if f.name not in ("links", "chunk", *new)]
    schema = T.StructType(rest + [T.StructField(name, T.LongType()) for name in new])

    def look_up(docs: pa.Table, known: pa.Table) -> pa.Table:
        known = known.sort_by("link")
        links, counts, best = (known.column(c).to_numpy() for c in ("link", "n", "best"))
        own = docs.column("links").combine_chunks()
        places = np.searchsorted(links, own.flatten().to_numpy())
        ends = np.append(0, np.cumsum(pc.list_value_length(own).to_numpy()))
        sums = [np.diff(ends), by_document(best[places], ends), by_document(counts[places], ends)]
        arrays = [docs.column(f.name) for f in rest] + [pa.array(s, pa.int64()) for s in sums]
        return pa.table(arrays, names=schema.names)

    return aligned.groupBy("chunk").cogroup(answers.groupBy("chunk")).applyInArrow(look_up, schema)
