"""Token ids in Arrow files of equal-length sequences.

A corpus becomes shards in document order. Each shard is an Arrow file whose
record batches hold two fixed-size lists per row: ``ids``, a sequence of token
ids, and ``mask``, which is false on the padding that ends the shard. A reader
maps the file into memory and takes any sequence without copying. A second
small Arrow file per shard says where each document lies.
"""

from __future__ import annotations

import json
import posixpath
import re
import uuid
from collections.abc import Iterator
from itertools import chain

import numpy as np
import pyarrow as pa
from pyarrow import fs as pafs
from pyspark import TaskContext
from pyspark.sql import DataFrame, SparkSession

from .byte_bpe import bytes_of
from .piece_table import PieceTable
from .text import LOWER, NON_SPACE, chunks, segments

SEQUENCE_LENGTH = 1024
ROWS_PER_BATCH = 512

_DOCS = pa.schema([("doc_id", pa.int64()), ("start", pa.int64()), ("n_tokens", pa.int64())])


def open_folder(uri: str) -> tuple[pafs.FileSystem, str]:
    """The file system and path of a folder given as a path or URI."""
    if uri.startswith("file:/"):
        uri = "/" + uri[5:].lstrip("/")
    return pafs.FileSystem.from_uri(uri)


#: Bytes that the tokenizer takes alike: upper and lower case, and all white space.
_ALIKE = np.where(NON_SPACE, LOWER, 32).astype(np.uint8)
#: A plain word of letters that no normalization but lower case changes, and marks behind it.
_PLAIN = re.compile("([A-Za-zÀ-ÖØ-öø-ÿ]+)([.,;:!?]*)")
#: What a word's last token ends with. Plain words hold no such character.
_END = "\0"


class WordEncoder:
    """Encodes distinct words with a byte-level tokenizer that lower-cases and drops white space.

    Plain words go through the merges all at once, as one text in which each
    word ends with a sign of its own; the tokenizer itself sees only the rest.
    """

    def __init__(self, definition: str):
        from tiktoken import Encoding
        from tokenizers import Tokenizer

        self.tokenizer = Tokenizer.from_str(definition)
        self.tokenizer.encode_special_tokens = True
        read = json.loads(definition)
        suffix, names = read["model"]["end_of_word_suffix"], read["model"]["vocab"]
        ranks, self.ends = {}, np.zeros(self.tokenizer.get_vocab_size(), bool)
        for name in names.keys() - {token["content"] for token in read["added_tokens"]}:
            last = name.endswith(suffix) and name != suffix
            ranks[bytes_of(name.removesuffix(suffix)) + _END.encode() if last else bytes_of(name)] = names[name]
            self.ends[names[name]] = last
        self.words = Encoding("words", pat_str=f"[^{_END}]+{_END}", mergeable_ranks=ranks, special_tokens={})

    def __call__(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """The ids of all words in one array, and the number of ids of each."""
        texts = [w.strip().decode() for w in words]
        found = list(map(_PLAIN.fullmatch, texts))
        plain = np.fromiter((m is not None for m in found), bool, len(found))
        parts = [(m[1].lower(), m[2]) for m in found if m]
        joined = "".join([f"{word}{_END}{marks}{_END}" if marks else word + _END for word, marks in parts])
        ids = self.words.encode_to_numpy(joined, disallowed_special=()).astype(np.int64)
        ends = np.flatnonzero(self.ends[ids]) + 1
        last = np.cumsum(np.fromiter((2 if marks else 1 for _, marks in parts), np.int64, len(parts))) - 1
        rest = [text for text, m in zip(texts, found) if not m]
        others = [e.ids for e in self.tokenizer.encode_batch_fast(rest, add_special_tokens=False)]
        counts = np.empty(len(words), np.int64)
        counts[plain] = np.diff(ends[last], prepend=0)
        counts[~plain] = np.fromiter(map(len, others), np.int64, len(others))
        out, own = np.empty(counts.sum(), np.int64), np.repeat(plain, counts)
        out[own], out[~own] = ids, np.fromiter(chain.from_iterable(others), np.int64)
        return out, counts


class ShardWriter:
    """Writes a stream of token ids as rows of ``length`` ids with masks."""

    def __init__(self, sink, kind: pa.DataType, length: int):
        self.length, self.left = length, np.zeros(0, kind.to_pandas_dtype())
        self.schema = pa.schema([("ids", pa.list_(kind, length)), ("mask", pa.list_(pa.bool_(), length))])
        self.file = pa.ipc.new_file(sink, self.schema)

    def _rows(self, ids: np.ndarray, filled: int) -> None:
        mask = np.arange(len(ids)) < filled
        arrays = [pa.FixedSizeListArray.from_arrays(pa.array(x), self.length) for x in (ids, mask)]
        self.file.write_batch(pa.record_batch(arrays, schema=self.schema))

    def write(self, ids: np.ndarray) -> None:
        size = self.length * ROWS_PER_BATCH
        self.left = np.concatenate([self.left, ids.astype(self.left.dtype)])
        whole = len(self.left) - len(self.left) % size
        for at in range(0, whole, size):
            self._rows(self.left[at : at + size], size)
        self.left = self.left[whole:]

    def close(self) -> None:
        if n := len(self.left):
            self._rows(np.pad(self.left, (0, -n % self.length)), n)
        self.file.close()


class Shard:
    """Random access to the sequences and documents of one shard."""

    def __init__(self, files: pafs.FileSystem, path: str):
        local = isinstance(files, pafs.LocalFileSystem)
        self.file = pa.ipc.open_file(pa.memory_map(path) if local else files.open_input_file(path))
        with files.open_input_file(path + ".docs") as source:
            self.documents = pa.ipc.open_file(source).read_all()
        self.length = self.file.schema.field("ids").type.list_size

    def sequence(self, row: int) -> tuple[np.ndarray, np.ndarray]:
        """The ids and the mask of one sequence; the ids are not copied."""
        batch, at = self.file.get_batch(row // ROWS_PER_BATCH), row % ROWS_PER_BATCH
        ids, mask = (batch.column(c)[at].values for c in ("ids", "mask"))
        return ids.to_numpy(), mask.to_numpy(zero_copy_only=False)

    def tokens(self, start: int, stop: int) -> np.ndarray:
        """The ids from one place of the shard to another."""
        size, parts = self.length * ROWS_PER_BATCH, []
        for k in range(start // size, -(-stop // size)):
            values = self.file.get_batch(k).column("ids").flatten().to_numpy()
            parts.append(values[max(start - k * size, 0) : stop - k * size])
        return parts[0] if len(parts) == 1 else np.concatenate([np.zeros(0, np.uint16), *parts])


def write_token_files(
    df: DataFrame, folder: str, definition: str, end_id: int, length: int = SEQUENCE_LENGTH
) -> list[tuple[int, int, int]]:
    """Encode whole texts in ascending ``doc_id`` order and write them as shards.

    ``definition`` is the tokenizer's JSON text. Every document ends with
    ``end_id``; a null or empty text is this id alone. Rows that share a
    ``doc_id`` follow one another by text; a null ``doc_id`` comes first.
    Other columns are ignored. A task writes its shard under a name of its
    own and renames it when it is complete, so that a repeated task leaves
    the same file. Returns (shard, documents, tokens) per shard.
    """
    shared = df.sparkSession.sparkContext.broadcast(definition)

    def write(batches):
        encoder = WordEncoder(shared.value)
        table = PieceTable(encoder)
        size = encoder.tokenizer.get_vocab_size()
        kind = pa.uint16() if max(size, end_id + 1) <= 65536 else pa.uint32()
        files, root = open_folder(folder)
        shard = TaskContext.get().partitionId()
        path = posixpath.join(root, f"shard-{shard:06d}.arrow")
        part = f"{path}.{uuid.uuid4().hex}"
        total = n_docs = 0
        with files.open_output_stream(part) as sink, files.open_output_stream(part + ".docs") as index:
            out, docs = ShardWriter(sink, kind, length), pa.ipc.new_file(index, _DOCS)
            for batch in batches:
                keys = batch.column(0)
                for row, data, offsets in chunks(batch.column(1)):
                    data = _ALIKE[data]
                    bounds, first = segments(data, offsets)
                    ids, counts = table.expand(data, bounds)
                    ends = np.concatenate([[0], np.cumsum(counts)])[first[1:]]
                    out.write(np.insert(ids, ends, end_id))
                    sizes = np.diff(ends, prepend=0) + 1
                    starts = total + np.cumsum(sizes) - sizes
                    arrays = [keys.slice(row, len(sizes)), pa.array(starts), pa.array(sizes)]
                    docs.write_batch(pa.record_batch(arrays, schema=_DOCS))
                    total, n_docs = total + int(sizes.sum()), n_docs + len(sizes)
            out.close()
            docs.close()
        if n_docs:
            files.move(part + ".docs", path + ".docs")
            files.move(part, path)
            yield pa.RecordBatch.from_pydict({"shard": [shard], "n_docs": [n_docs], "n_tokens": [total]})
        else:
            files.delete_file(part + ".docs")
            files.delete_file(part)

    files, root = open_folder(folder)
    files.create_dir(root, recursive=True)
    rows = df.select("doc_id", "text").repartitionByRange("doc_id").sortWithinPartitions("doc_id", "text")
    written = rows.mapInArrow(write, "shard long, n_docs long, n_tokens long")
    return sorted(tuple(r) for r in written.collect())  # one row per file


def read_token_files(spark: SparkSession, folder: str, shards: list[tuple[int, int, int]]) -> DataFrame:
    """The documents of written shards: doc_id, start, n_tokens and ids.

    ``start`` counts the tokens of all documents before; ``ids`` holds the
    token ids as little-endian unsigned 32-bit integers.
    """
    ends = np.cumsum([tokens for _, _, tokens in shards], dtype=np.int64)
    rows = [(shard, int(end) - tokens) for (shard, _, tokens), end in zip(shards, ends)]

    def documents(path: str, files: pafs.FileSystem, start: int) -> Iterator[pa.RecordBatch]:
        shard = Shard(files, path)
        for docs in shard.documents.to_batches(max_chunksize=256):
            spans = zip(docs.column("start").to_pylist(), docs.column("n_tokens").to_pylist())
            ids = [shard.tokens(a, a + n).astype("<u4").tobytes() for a, n in spans]
            starts = pa.array(docs.column("start").to_numpy() + start)
            arrays = [docs.column("doc_id"), starts, docs.column("n_tokens"), pa.array(ids, pa.binary())]
            yield pa.RecordBatch.from_arrays(arrays, ["doc_id", "start", "n_tokens", "ids"])

    def read(batches):
        files, root = open_folder(folder)
        for batch in batches:
            for row in batch.to_pylist():
                yield from documents(posixpath.join(root, f"shard-{row['shard']:06d}.arrow"), files, row["start"])

    listed = spark.createDataFrame(rows, "shard long, start long").repartition(max(len(rows), 1))
    return listed.mapInArrow(read, "doc_id long, start long, n_tokens long, ids binary")
