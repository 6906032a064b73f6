"""An n-gram language model of a corpus as a trie on disk.

Every word is counted after the word before it and after the two words before
it, over the whole corpus. Each level of the trie is written as shards. A shard
holds its contexts as an Elias-Fano sequence, and all of their successors as a
second one, each relative to its context; counts are exact, probabilities are
quantised to a byte. The place of a pair of words in the first level stands for
it as a context in the second, and a word is numbered there among the
successors of the word in front, so that both stay small. Tasks map the shards
into memory and look up only what their texts need. What was never seen after
two words backs off to one, and then to the single words' probabilities.
"""

from __future__ import annotations

import posixpath
import uuid

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, Row
from pyspark.sql import functions as F

from .elias_fano import EliasFano
from .tasks import add_columns
from .text import LOWER, NON_SPACE, by_document, chunks, hash_words, split_words
from .token_files import open_folder

#: Stands for the end of a text, and for what precedes its first word.
END = np.uint64(0x1F83D9ABFB41BD6B)
#: The bits of a word's hash that tell it from other successors of a context.
LOW = np.uint64(0xFFFFFFFF)
#: A task counts within about this many bytes of text before the shuffle.
COUNTED_BYTES = 6_000_000
#: Words are looked up for about this many bytes of text at once.
READ_BYTES = 2_000_000
#: Taken from each count of a successor and given to unseen ones.
DISCOUNT = 0.5
#: Stands for a pair of words, or a successor's number, that the model lacks.
UNSEEN = np.uint64(2**64 - 1)
#: Probabilities are kept as steps of this size in log10, from 1 down to 10**-8.
STEP = 8 / 254


def quantise(p: np.ndarray) -> np.ndarray:
    """Probabilities as bytes; 255 stands for 0."""
    steps = np.round(-np.log10(np.maximum(p, 1e-30)) / STEP)
    return np.where(steps > 254, 255, steps).astype(np.uint8)


_VALUES = np.append(10 ** (-STEP * np.arange(255)), 0.0)


def tokens(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Token hashes of texts with their ends, the token before each, and each text's first token."""
    words = split_words(LOWER[data], offsets, NON_SPACE)
    found = np.insert(hash_words(words), words.first[1:], END)
    return found, np.insert(found[:-1], 0, END), words.first + np.arange(len(words.first))


def two_words(pair: np.ndarray, first: np.ndarray) -> np.ndarray:
    """The context of two tokens in front of each token, from each token's pair; 0 at the start of a text."""
    context = np.insert(pair[:-1], 0, 0)
    context[first[:-1]] = 0
    return context


def _width(n_shards: int) -> int:
    """How many contexts fall into the range of one shard."""
    return (2**64 - 1) // n_shards


def _edges(context: np.ndarray, n_shards: int) -> np.ndarray:
    """Where the range of each shard begins and ends in sorted contexts."""
    starts = np.arange(n_shards, dtype=np.uint64) * np.uint64(_width(n_shards))
    return np.append(np.searchsorted(context, starts), len(context))


def _planes(numbers: np.ndarray) -> bytes:
    """The lowest bytes of all numbers, then the next ones: small numbers compress well in this order."""
    return numbers.view(np.uint8).reshape(len(numbers), -1).T.tobytes()


def _numbers(planes: bytes, kind: type) -> np.ndarray:
    columns = np.frombuffer(planes, np.uint8).reshape(np.dtype(kind).itemsize, -1)
    return np.ascontiguousarray(columns.T).view(kind).ravel()


def _pack(context: np.ndarray, successor: np.ndarray, counts: np.ndarray) -> tuple[bytes, ...]:
    """Successors sorted by context, with the distance between contexts given once for each."""
    first = np.flatnonzero(np.diff(context, prepend=~context[:1]))
    runs = np.diff(first, append=len(context))
    steps = np.diff(context[first], prepend=np.uint64(0))
    return _planes(steps), *(_planes(x.astype(np.uint32)) for x in (runs, successor, counts))


def _unpack(steps: bytes, runs: bytes, successor: bytes, counts: bytes) -> tuple[np.ndarray, ...]:
    context = np.repeat(np.cumsum(_numbers(steps, np.uint64), dtype=np.uint64), _numbers(runs, np.uint32))
    return context, _numbers(successor, np.uint32), _numbers(counts, np.uint32)


def _merge(context: np.ndarray, successor: np.ndarray, counts: np.ndarray) -> tuple[np.ndarray, ...]:
    """Sum the counts of equal (context, successor) pairs; sorted. Successors have 32 bits."""
    order = np.argsort(context)
    context = context[order]
    number = np.cumsum(np.diff(context, prepend=context[:1]) != 0).astype(np.uint64)
    key = (number << np.uint64(32)) | successor[order]
    inner = np.argsort(key)
    key, counts = key[inner], counts[order[inner]]
    first = np.flatnonzero(np.diff(key, prepend=~key[:1]))
    successor = key[first] & LOW
    return context[first], successor, np.add.reduceat(counts, first) if len(first) else counts


def _arrays(sequence: EliasFano) -> list[np.ndarray]:
    return [np.array([sequence.n, sequence.low_bits]), sequence.low, sequence.high, sequence.zeros]


def _mapped(column: pa.Array, kind: type) -> np.ndarray:
    """The numbers in a column's only row, left where they are; taking the row as a scalar would copy them."""
    size = pc.binary_length(column)[0].as_py()
    return np.frombuffer(column.buffers()[2], kind, size // np.dtype(kind).itemsize) if size else np.empty(0, kind)


class Shard:
    """The contexts of one length in one range, with their successors."""

    KINDS = [np.int64, np.uint64, np.uint64, np.int64] * 2 + [np.uint64, np.int64, np.int64, np.uint8, np.uint8]

    def __init__(self, arrays: list[np.ndarray]):
        self.contexts = EliasFano(*map(int, arrays[0]), *arrays[1:4])
        self.successors = EliasFano(*map(int, arrays[4]), *arrays[5:8])
        self.bits, self.counts, self.starts, self.left, self.shares = arrays[8:]

    @staticmethod
    def build(context: np.ndarray, successor: np.ndarray, counts: np.ndarray) -> list[np.ndarray]:
        """The arrays of a shard from merged pairs."""
        first = np.flatnonzero(np.diff(context, prepend=~context[:1]))
        total = np.add.reduceat(counts, first)
        number = np.repeat(np.arange(len(first)), np.diff(first, append=len(context)))
        share = (counts - DISCOUNT) / total[number]
        bits = np.array([int(successor.max()).bit_length()], np.uint64)
        left = quantise(1 - np.bincount(number, share, len(first)))
        contexts, successors = EliasFano.build(context[first]), EliasFano.build(number.astype(np.uint64) << bits | successor)
        return [*_arrays(contexts), *_arrays(successors), bits, total, first, left, quantise(share)]

    @classmethod
    def read(cls, files, path: str) -> Shard:
        source = pa.memory_map(path) if files.type_name == "local" else files.open_input_file(path)
        row = pa.ipc.open_file(source).get_batch(0)
        return cls([_mapped(column, kind) for column, kind in zip(row.columns, cls.KINDS)])

    def find(self, number: np.ndarray, successor: np.ndarray) -> np.ndarray:
        """The place of each successor of the context with this number, or -1."""
        place = self.successors.find(number.astype(np.uint64) << self.bits | successor)
        return np.where(successor >> self.bits > 0, -1, place)


def _path(root: str, words: int, shard: int) -> str:
    return posixpath.join(root, f"after-{words}-{shard:06d}.arrow")


class Level:
    """All shards of the contexts of one or two words, opened for look-ups."""

    def __init__(self, folder: str, words: int, n_shards: int):
        files, root = open_folder(folder)
        paths = [_path(root, words, k) for k in range(n_shards)]
        there = [info.is_file for info in files.get_file_info(paths)]
        self.shards = [Shard.read(files, path) if known else None for path, known in zip(paths, there)]
        self.words = words

    def look_up(self, context: np.ndarray, successor: np.ndarray) -> tuple[np.ndarray, ...]:
        """For each pair: the context's free share and the successor's share.

        After one word also the context's count, the pair as a context of two
        words, and the successor's number among those of its context.
        """
        n, n_shards = len(context), len(self.shards)
        order = np.argsort(context)
        context, successor = context[order], successor[order]
        left, share, counts = np.ones(n), np.zeros(n), np.zeros(n, np.int64)
        pair, rank = np.full(n, UNSEEN), np.full(n, UNSEEN)
        edges = _edges(context, n_shards)
        for k, (shard, a, b) in enumerate(zip(self.shards, edges[:-1], edges[1:])):
            if shard is None or a == b:
                continue
            first = np.flatnonzero(np.diff(context[a:b], prepend=~context[a : a + 1]))
            number = shard.contexts.find(context[a:b][first] - np.uint64(k * _width(n_shards)))
            number = np.repeat(number, np.diff(first, append=b - a))
            known = a + np.flatnonzero(number >= 0)
            number = number[number >= 0]
            left[known] = _VALUES[shard.left[number]]
            if self.words == 1:
                counts[known] = shard.counts[number]
            place = shard.find(number, successor[known])
            known, number, place = known[place >= 0], number[place >= 0], place[place >= 0]
            share[known] = _VALUES[shard.shares[place]]
            if self.words == 1:
                rank[known] = place - shard.starts[number]
                # Neighbours go to different shards of the next level, so frequent words are spread over all.
                row, column = (x.astype(np.uint64) for x in np.divmod(place, n_shards))
                pair[known] = column * np.uint64(_width(n_shards)) + row * np.uint64(n_shards) + np.uint64(k + 1)
        back = np.empty_like(order)
        back[order] = np.arange(n)
        found = (left, share, counts, pair, rank) if self.words == 1 else (left, share)
        return tuple(x[back] for x in found)


def train(df: DataFrame, folder: str, text: str = "text") -> tuple[int, int, int]:
    """Count all whole texts and write the model; returns (shards, tokens, distinct tokens).

    The texts are read once for each level. Each task first counts within a few
    megabytes of text, so that frequent words take one entry from each. Null
    texts count as empty ones: an end.
    """
    n_shards = int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    files, root = open_folder(folder)
    files.create_dir(root, recursive=True)
    rows = _train_level(df.select(text), folder, 1, n_shards)
    _train_level(df.select(text), folder, 2, n_shards)
    return n_shards, sum(r["tokens"] for r in rows), sum(r["words"] for r in rows)


def _train_level(texts: DataFrame, folder: str, words: int, n_shards: int) -> list[Row]:
    """Write the successors of all contexts of one length; after two words, those of one must be there."""

    def count(batches):
        single = Level(folder, 1, n_shards) if words == 2 else None

        def pairs(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
            found, context, first = tokens(data, offsets)
            if single is None:
                return context, found & LOW
            *_, pair, rank = single.look_up(context, found & LOW)
            return two_words(pair, first), rank

        def packed(parts: list[tuple[np.ndarray, np.ndarray]]) -> pa.RecordBatch:
            context, successor = (np.concatenate(x) for x in zip(*parts))
            parts.clear()
            context, successor, counts = _merge(context, successor, np.ones(len(context), np.int64))
            edges = _edges(context, n_shards)
            rows = [
                (k, *_pack(context[a:b] - np.uint64(k * _width(n_shards)), successor[a:b], counts[a:b]))
                for k, (a, b) in enumerate(zip(edges[:-1], edges[1:]))
                if b > a
            ]
            return pa.RecordBatch.from_pydict(dict(zip(["shard", "contexts", "runs", "successors", "counts"], zip(*rows))))

        parts, size = [], 0
        for batch in batches:
            for _, data, offsets in chunks(batch.column(0), READ_BYTES):
                parts.append(pairs(data, offsets))
                size += len(data)
                if size > COUNTED_BYTES:
                    yield packed(parts)
                    size = 0
        if parts:
            yield packed(parts)

    def write(batches):
        parts = []
        for batch in batches:  # of one shard, as each has a partition of its own
            for row in range(batch.num_rows):
                shard, *packed = (column[row].as_py() for column in batch.columns)
                parts.append(_unpack(*packed))
        if not parts:
            return
        context, successor, counts = (np.concatenate(x) for x in zip(*parts))
        parts.clear()
        context, successor, counts = _merge(context, successor.astype(np.uint64), counts.astype(np.int64))
        built = Shard.build(context, successor, counts)
        if words == 2:
            built[9] = built[10] = built[9][:0]  # only asked for after one word
        arrays = [pa.array([a.tobytes()], pa.large_binary()) for a in built]
        files, root = open_folder(folder)
        path = _path(root, words, shard)
        part = f"{path}.{uuid.uuid4().hex}"
        row = pa.RecordBatch.from_arrays(arrays, [str(i) for i in range(len(arrays))])
        with files.open_output_stream(part) as sink, pa.ipc.new_file(sink, row.schema) as out:
            out.write_batch(row)
        files.move(part, path)
        sums = {"tokens": [int(counts.sum())], "words": [len(np.unique(context))]}
        yield pa.RecordBatch.from_pydict({"shard": [shard]} | sums)

    fields = "shard long, contexts binary, runs binary, successors binary, counts binary"
    placed = texts.mapInArrow(count, fields).repartitionById(n_shards, F.col("shard").cast("int"))
    return placed.mapInArrow(write, "shard long, tokens long, words long").collect()  # one per shard


def score(df: DataFrame, folder: str, model: tuple[int, int, int], text: str = "text") -> DataFrame:
    """Replace column ``text`` by what the model says of each whole text.

    New columns: ``n_tokens`` (words and the end), ``n_known`` (those seen in
    training), ``base_score``, the log10 probability by single words, and
    ``score``, by words given the two words before. A null text counts as empty:
    an end alone. With a model of no texts every token is unknown. Every row
    is scored by itself; other columns stay, but one with a new column's
    name is replaced.
    """
    at = df.columns.index(text)
    n_shards, n_tokens, n_words = model

    def start():
        single, double = (Level(folder, words, n_shards) for words in (1, 2))

        def compute(batch: pa.RecordBatch):
            columns = []
            for _, data, offsets in chunks(batch.column(at), READ_BYTES):
                found, before, first = tokens(data, offsets)
                left, share, counts, pair, rank = single.look_up(before, found & LOW)
                left_2, share_2 = double.look_up(two_words(pair, first), rank)
                # Every token is the context of the next, and an end that of its text's first.
                own = np.append(counts[1:], 0)
                own[first[1:] - 1] = counts[first[:-1]]
                alone = (own + 0.5) / (n_tokens + 0.5 * (n_words + 1))
                chance = share_2 + left_2 * (share + left * alone)
                logs = [np.log10(alone), np.log10(chance + 1e-30)]
                sums = [np.add.reduceat(x, first[:-1]) for x in logs]
                columns.append((np.diff(first), by_document(own > 0, first), *sums))
            kinds = [pa.int64(), pa.int64(), pa.float64(), pa.float64()]
            return [pa.array(np.concatenate(values), kind) for values, kind in zip(zip(*columns), kinds)]

        return compute

    return add_columns(df, "n_tokens long, n_known long, base_score double, score double", start, drop=[text])
