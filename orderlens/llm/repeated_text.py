"""Finding long byte strings that occur more than once in a corpus.

A string of ``length`` bytes repeats if it starts anywhere else, in the same
document or another. Every such string contains an anchor, the 64-byte piece
with the smallest hash, at a place that depends on its bytes alone. The search
narrows intervals of strings around anchors, breadth first:

1. anchors that occur once end the search of their strings;
2. neighbouring strings of one anchor form a block. If the bytes they all share
   occur once, none of them repeats; if the bytes they cover together repeat,
   all do;
3. only the strings of blocks that remain open, at the edges of repeated
   passages, are compared one by one.

Each level is one pass over the texts. Tasks send hashes to shards, which keep
those seen twice in a compact file; the next pass looks them up there. No group
of equal strings is ever gathered in one place.
"""

from __future__ import annotations

import posixpath
import uuid
from collections.abc import Callable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from ..session import new_job_folder
from .elias_fano import EliasFano
from .tasks import add_columns
from .text import _BASE, _CODES, chunks, mix, powers, ranges
from .token_files import open_folder

ANCHOR = 64
BLOCK = 32
#: Values whose smallest neighbours are sought at once.
CACHED = 16_384
_INVERSE = np.uint64(pow(int(_BASE), -1, 1 << 64))
_POSITION = np.uint64(0xFFFFFFFF)


class Factors:
    """Powers of the hash base and of its inverse, kept between the chunks of a task."""

    def __init__(self):
        self.powers = self.inverse = np.zeros(0, np.uint64)

    def __call__(self, n: int) -> tuple[np.ndarray, np.ndarray]:
        if len(self.powers) < n:
            self.powers, self.inverse = powers(n), np.full(n, _INVERSE)
            self.inverse[:1] = 1
            np.multiply.accumulate(self.inverse, out=self.inverse)
        return self.powers, self.inverse


def smallest(values: np.ndarray, width: int) -> np.ndarray:
    """The smallest of each ``width`` neighbouring values, in pieces that stay in the processor's cache."""
    out = np.empty(len(values) - width + 1, values.dtype)
    for at in range(0, len(out), CACHED):
        own, span = values[at : at + CACHED + width - 1], 1
        while span * 2 <= width:
            own = np.minimum(own[:-span], own[span:])
            span *= 2
        np.minimum(own[: len(own) - width + span], own[width - span :], out=out[at : at + CACHED])
    return out


class Strings:
    """The strings of ``length`` bytes in a chunk of documents: their starts, anchors and hashes."""

    def __init__(self, data: np.ndarray, offsets: np.ndarray, length: int, factors: Factors):
        self.length, n = length, len(data)
        raised, self.scale = factors(n + 1)
        self.sums = np.zeros(n + 1, np.uint64)
        np.cumsum(_CODES[data] * raised[:n], out=self.sums[1:])
        self.starts = ranges(offsets[:-1], np.maximum(np.diff(offsets) - length + 1, 0))
        self.anchors = np.zeros(0, np.int64)
        if len(self.starts):
            width = length - ANCHOR + 1
            least = (self.sums[ANCHOR:] - self.sums[:-ANCHOR]) * self.scale[: n - ANCHOR + 1]
            least &= ~_POSITION
            least |= np.arange(len(least), dtype=np.uint64)
            least = smallest(least, width)
            self.anchors = (least[self.starts] & _POSITION).astype(np.int64)

    def hash(self, a: np.ndarray, b: np.ndarray) -> np.ndarray:
        """Hashes of the bytes from each a to each b."""
        return mix((self.sums[b] - self.sums[a]) * self.scale[a] + (b - a).astype(np.uint64))

    def keep(self, chosen: np.ndarray) -> None:
        self.starts, self.anchors = self.starts[chosen], self.anchors[chosen]

    def anchor_keys(self) -> tuple[np.ndarray, np.ndarray]:
        """A hash of each distinct anchor, and the number of each string's anchor among them."""
        new = np.ones(len(self.anchors), bool)
        new[1:] = self.anchors[1:] != self.anchors[:-1]
        distinct = self.anchors[new]  # anchors never go back as strings go on
        return self.hash(distinct, distinct + ANCHOR), np.cumsum(new) - 1

    def block_keys(self) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
        """Per block, hashes of the bytes its strings cover and of those they share; each string's block."""
        block = (self.anchors - self.starts) // BLOCK
        new = np.ones(len(block), bool)
        new[1:] = (self.anchors[1:] != self.anchors[:-1]) | (block[1:] != block[:-1])
        first = np.flatnonzero(new)
        last = np.append(first[1:], len(block)) - 1 if len(first) else first
        covered = self.hash(self.starts[first], self.starts[last] + self.length)
        # The shared bytes are those of a whole block, wherever its strings are cut off.
        latest = self.anchors[first] - block[first] * BLOCK
        shared = self.hash(latest, latest + self.length - BLOCK + 1) + block[first].astype(np.uint64)
        return mix(covered + np.uint64(1)), mix(shared + np.uint64(2)), np.cumsum(new) - 1

    def string_keys(self) -> np.ndarray:
        return mix(self.hash(self.starts, self.starts + self.length) + np.uint64(3))


class RepeatedKeys:
    """Reads the hashes that occurred at least twice in a pass."""

    def __init__(self, folder: str, n_shards: int):
        self.files, self.root = open_folder(folder)
        paths = [posixpath.join(self.root, f"shard-{k:06d}.arrow") for k in range(n_shards)]
        there = self.files.get_file_info(paths)
        self.shards = [self._read(path) if info.is_file else None for path, info in zip(paths, there)]

    def _read(self, path: str) -> EliasFano:
        local = self.files.type_name == "local"
        row = pa.ipc.open_file(pa.memory_map(path) if local else self.files.open_input_file(path)).get_batch(0)
        sizes, low, high, zeros = (
            np.frombuffer(c[0].as_buffer(), kind) for c, kind in zip(row.columns, (np.int64, np.uint64, np.uint64, np.int64))
        )
        return EliasFano(int(sizes[0]), int(sizes[1]), low, high, zeros)

    def __call__(self, keys: np.ndarray) -> np.ndarray:
        """Which keys are among them."""
        order = np.argsort(keys)
        place = shard_of(keys[order], len(self.shards))
        edges = np.searchsorted(place, np.arange(len(self.shards) + 1))
        found = np.zeros(len(keys), bool)
        for shard, a, b in zip(self.shards, edges[:-1], edges[1:]):
            if shard is not None and b > a:
                found[order[a:b]] = shard.find(keys[order[a:b]]) >= 0
        return found


def shard_of(keys: np.ndarray, n_shards: int) -> np.ndarray:
    return ((keys >> np.uint64(32)) * np.uint64(n_shards)) >> np.uint64(32)


def repeated_keys(df: DataFrame, start: Callable[[], Callable], n_shards: int) -> str:
    """Collect hashes from all texts and write those that occur at least twice; returns their folder.

    ``start`` returns the function from a chunk's bytes and offsets to its
    hashes. A chunk sends a hash at most twice, however often it holds it.
    """
    folder = new_job_folder(df.sparkSession, "repeated_keys")

    def send(batches):
        keys_of = start()
        for batch in batches:
            for _, data, offsets in chunks(batch.column(0), 2_000_000):
                keys, counts = np.unique(keys_of(data, offsets), return_counts=True)
                keys = np.repeat(keys, np.minimum(counts, 2))
                edges = np.searchsorted(shard_of(keys, n_shards), np.arange(n_shards + 1))
                rows = [(k, keys[a:b].tobytes()) for k, (a, b) in enumerate(zip(edges[:-1], edges[1:])) if b > a]
                if rows:
                    yield pa.RecordBatch.from_pydict(dict(zip(("shard", "keys"), zip(*rows))))

    def write(batches):
        files, root = open_folder(folder)
        shard, parts = None, []

        def close():
            keys = np.sort(np.concatenate(parts))
            keys = np.unique(keys[1:][keys[1:] == keys[:-1]])
            made = EliasFano.build(keys)
            arrays = [np.array([made.n, made.low_bits]), made.low, made.high, made.zeros]
            row = pa.RecordBatch.from_arrays([pa.array([a.tobytes()], pa.large_binary()) for a in arrays], list("slhz"))
            path = posixpath.join(root, f"shard-{shard:06d}.arrow")
            part = f"{path}.{uuid.uuid4().hex}"
            with files.open_output_stream(part) as sink, pa.ipc.new_file(sink, row.schema) as out:
                out.write_batch(row)
            files.move(part, path)
            return pa.RecordBatch.from_pydict({"n": [len(keys)]})

        for batch in batches:
            for at, keys in zip(batch.column(0).to_pylist(), batch.column(1).to_pylist()):
                if parts and at != shard:
                    yield close()
                    parts = []
                shard = at
                parts.append(np.frombuffer(keys, np.uint64))
        if parts:
            yield close()

    files, root = open_folder(folder)
    files.create_dir(root, recursive=True)
    sent = df.mapInArrow(send, "shard long, keys binary")
    sent.repartition(n_shards, "shard").sortWithinPartitions("shard").mapInArrow(write, "n long").count()
    return folder


def remove_repeats(df: DataFrame, length: int = 400, text: str = "text") -> DataFrame:
    """Replace column ``text`` by its bytes without those in repeated strings of ``length`` bytes.

    New columns: ``n_bytes``; ``n_removed``; ``n_spans``, the maximal removed
    runs; ``kept``, the remaining bytes. Strings are judged on the texts as
    given, every occurrence is removed, and none crosses two texts. A null
    text counts as empty; one shorter than ``length`` stays whole. Repeated
    rows of that length or more are removed whole. Other columns stay, but
    one with a new column's name is replaced.
    """
    if length < ANCHOR + BLOCK:
        raise ValueError(f"length must be at least {ANCHOR + BLOCK}")
    texts, n_shards = df.select(text), int(df.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    folders: list[str] = []

    def narrowed():
        """The strings of a chunk that the passes so far leave open, and those found to repeat."""
        passes, factors = [RepeatedKeys(folder, n_shards) for folder in folders], Factors()

        def narrow(data: np.ndarray, offsets: np.ndarray) -> tuple[Strings, np.ndarray]:
            strings, repeated = Strings(data, offsets, length, factors), np.zeros(0, np.int64)
            if passes:
                keys, number = strings.anchor_keys()
                strings.keep(passes[0](keys)[number])
            if len(passes) > 1:
                covered, shared, block = strings.block_keys()
                whole = passes[1](covered)
                open_ = passes[1](shared) & ~whole
                repeated = strings.starts[whole[block]]
                if len(passes) > 2:
                    # Strings of a repeated block can equal those of one that is still open.
                    open_ = passes[2](shared)
                strings.keep(open_[block])
            if len(passes) > 3:
                repeated = np.concatenate([repeated, strings.starts[passes[3](strings.string_keys())]])
            return strings, repeated

        return narrow

    levels = [
        lambda strings: strings.anchor_keys()[0],
        lambda strings: np.concatenate(strings.block_keys()[:2]),
        lambda strings: np.repeat(strings.block_keys()[1], 2),  # open blocks count from the first
        lambda strings: strings.string_keys(),
    ]
    for keys in levels:

        def start(keys=keys):
            narrow = narrowed()
            return lambda data, offsets: keys(narrow(data, offsets)[0])

        folders = [*folders, repeated_keys(texts, start, n_shards)]

    at = df.columns.index(text)

    def start_removal():
        narrow = narrowed()

        def compute(batch: pa.RecordBatch):
            sizes, removed, spans, kept = [], [], [], []
            for _, data, offsets in chunks(batch.column(at), 2_000_000):
                repeated = narrow(data, offsets)[1]
                cover = np.zeros(len(data) + 1, np.int64)
                np.add.at(cover, repeated, 1)
                np.subtract.at(cover, repeated + length, 1)
                gone = np.cumsum(cover[:-1]) > 0
                for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist()):
                    own = gone[a:b]
                    sizes.append(b - a)
                    removed.append(int(own.sum()))
                    spans.append(int(own[:1].sum() + (own[1:] & ~own[:-1]).sum()))
                    kept.append(data[a:b][~own].tobytes())
            return [*(pa.array(x, pa.int64()) for x in (sizes, removed, spans)), pa.array(kept, pa.binary())]

        return compute

    return add_columns(df, "n_bytes long, n_removed long, n_spans long, kept binary", start_removal, drop=[text])
