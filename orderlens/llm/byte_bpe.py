"""Byte-level BPE encoding by replaying merges over the distinct words of a corpus.

All distinct words of a chunk are laid out in one sequence of byte tokens. An
inverted index leads from merge ranks to the positions whose token pairs they
join; merges are applied in rank order and touch only these positions and
their neighbours. Every word is thus encoded once, however often it occurs.
"""

from __future__ import annotations

import base64

import numpy as np
import pyarrow as pa
import regex
from pyspark.sql import DataFrame

from .piece_table import PieceTable
from .tasks import add_columns
from .text import chunks, segments

#: Contractions, then runs of letters, numbers or other signs with an optional space, then white space.
SPLIT_PATTERN = r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
#: Byte-level tokenizers write bytes without a printable sign as characters from 256 on, in order.
_UNSEEN = [*range(33), *range(127, 161), 173]
_BYTE_OF = {chr(256 + n): b for n, b in enumerate(_UNSEEN)} | {chr(b): b for b in range(256) if b not in _UNSEEN}

#: Text that a task encodes at a time, which bounds its memory: ids and places take many times the room of their text.
ENCODED_BYTES = 1_000_000


def bytes_of(name: str) -> bytes:
    """The bytes that a byte-level tokenizer's token stands for."""
    return bytes(map(_BYTE_OF.__getitem__, name))


def read_ranks(path: str) -> dict[bytes, int]:
    """The tokens of a rank file: one base64 token and its id per line."""
    with open(path, "rb") as lines:
        return {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}


class MergeReplay:
    """Encodes lists of distinct text segments with a rank table."""

    def __init__(self, ranks: dict[bytes, int], pairs: np.ndarray, pair_ranks: np.ndarray):
        self.ranks, self.pairs, self.pair_ranks = ranks, pairs, pair_ranks
        self.single = np.array([ranks[bytes([b])] for b in range(256)], np.int64)
        self.width = max(ranks.values()) + 1
        self.find = regex.compile(SPLIT_PATTERN).findall

    @staticmethod
    def tables(ranks: dict[bytes, int]) -> tuple[dict[bytes, int], np.ndarray, np.ndarray]:
        """The vocabulary with every pair of tokens that joins to a third, and its rank."""
        width = max(ranks.values()) + 1
        merges = {
            ranks[token[:i]] * width + ranks[token[i:]]: rank
            for token, rank in ranks.items()
            for i in range(1, len(token))
            if token[:i] in ranks and token[i:] in ranks
        }
        pairs = np.array(sorted(merges), np.int64)
        return ranks, pairs, np.array([merges[p] for p in pairs.tolist()], np.int64)

    def split(self, segment: bytes) -> list[bytes]:
        if segment[:1] == b" " and segment[1:].isalpha():
            return [segment]
        return [w.encode() for w in self.find(segment.decode())]

    def __call__(self, segments: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of all segments and the number of ids of each."""
        found = list(map(self.split, segments))
        words = [w for own in found for w in own]
        whole = np.fromiter((self.ranks.get(w, -1) for w in words), np.int64, len(words))
        rest = np.flatnonzero(whole < 0)
        counts = np.ones(len(words), np.int64)
        ids, counts[rest] = self.replay([words[i] for i in rest])
        out = np.empty(counts.sum(), np.int64)
        split = np.repeat(whole < 0, counts)
        out[split], out[~split] = ids, whole[whole >= 0]
        ends = np.cumsum(np.fromiter(map(len, found), np.int64, len(found)))
        return out, np.diff(np.concatenate([[0], np.cumsum(counts)])[np.concatenate([[0], ends])])

    def rank(self, left: np.ndarray, right: np.ndarray) -> np.ndarray:
        """The rank at which two neighbouring tokens merge; ``width`` if they never do."""
        pair = left * self.width + right
        at = np.minimum(np.searchsorted(self.pairs, pair), len(self.pairs) - 1)
        return np.where(self.pairs[at] == pair, self.pair_ranks[at], self.width)

    def replay(self, words: list[bytes]) -> tuple[np.ndarray, np.ndarray]:
        """Apply all merges to all words at once, from the lowest rank to the highest.

        ``due`` is the inverted index: it holds, for the left position of
        every pair, the rank that merges it. A band of ranks takes its
        positions from there; within the band each word applies its lowest
        rank first, and only the merged pair and its neighbours change.
        """
        if not words:
            return np.zeros(0, np.int64), np.zeros(0, np.int64)
        lengths = np.fromiter(map(len, words), np.int64, len(words))
        starts = np.cumsum(lengths) - lengths
        tokens = self.single[np.frombuffer(b"".join(words), np.uint8)]
        n = len(tokens)
        word = np.repeat(np.arange(len(words), dtype=np.int32), lengths)
        after, before = np.arange(1, n + 1, dtype=np.int32), np.arange(-1, n - 1, dtype=np.int32)
        after[starts + lengths - 1] = -1
        before[starts] = -1
        due = np.full(n, self.width, np.int32)
        inner = np.flatnonzero(after >= 0)
        due[inner] = self.rank(tokens[inner], tokens[inner + 1])
        bound = 256
        while bound < 2 * self.width:
            bound = int(bound * 1.25)
            places = np.flatnonzero(due < min(bound, self.width))
            while len(places):
                ranks, owner = due[places], word[places]
                first = np.flatnonzero(np.diff(owner, prepend=-1))
                lowest = np.minimum.reduceat(ranks, first)
                chosen = ranks == np.repeat(lowest, np.diff(first, append=len(places)))
                left = places[chosen]
                # Of overlapping equal pairs, as in a run of one letter, every second one merges.
                linked = np.concatenate([[False], after[left[:-1]] == left[1:]])
                order = np.arange(len(left))
                run = np.maximum.accumulate(np.where(linked, 0, order))
                left = left[(order - run) % 2 == 0]
                right = after[left]
                tokens[left] = due[left]
                tokens[right], due[right] = -1, self.width
                after[left] = after[right]
                follows = after[left] >= 0
                before[after[left][follows]] = left[follows]
                ahead = before[left]
                touched = np.concatenate([left, ahead[ahead >= 0]])
                due[touched] = self.width
                paired = touched[after[touched] >= 0]
                due[paired] = self.rank(tokens[paired], tokens[after[paired]])
                places = np.flatnonzero(due < min(bound, self.width))
        alive = tokens >= 0
        return tokens[alive], np.add.reduceat(alive.astype(np.int64), starts)


def encode(
    df: DataFrame, ranks: dict[bytes, int], text: str = "text", ids: str = "ids"
) -> DataFrame:
    """Replace column ``text`` by the token ids of each whole text, an array in ``ids``.

    ``ranks`` is a vocabulary of fixed size and is sent to every executor.
    Each match of :data:`SPLIT_PATTERN` is encoded by itself. Null and empty texts get
    an empty array; repeated rows are encoded alike; other columns stay.
    """
    shared = df.sparkSession.sparkContext.broadcast(MergeReplay.tables(ranks))
    at = df.columns.index(text)

    def start():
        table = PieceTable(MergeReplay(*shared.value))

        def compute(batch: pa.RecordBatch):
            values, sizes = [], []
            for _, data, offsets in chunks(batch.column(at)):
                bounds, first = segments(data, offsets)
                found, counts = table.expand(data, bounds)
                total = np.concatenate([[0], np.cumsum(counts)])
                values.append(found)
                sizes.append(np.diff(total[first]))
            ends = np.concatenate([[0], np.cumsum(np.concatenate(sizes))]).astype(np.int32)
            return [pa.ListArray.from_arrays(pa.array(ends), pa.array(np.concatenate(values)))]

        return compute

    return add_columns(df, f"`{ids}` array<int>", start, drop=[text], cut=(at, ENCODED_BYTES))


def decode(df: DataFrame, ranks: dict[bytes, int], ids: str = "ids", decoded: str = "decoded") -> DataFrame:
    """Add the bytes that the token ids stand for; null ids give null."""
    shared = df.sparkSession.sparkContext.broadcast(ranks)
    at = df.columns.index(ids)

    def start():
        tokens: list[bytes] = [b""] * (max(shared.value.values()) + 1)
        for token, rank in shared.value.items():
            tokens[rank] = token
        lengths = np.fromiter(map(len, tokens), np.int64, len(tokens))
        starts = np.cumsum(lengths) - lengths
        joined = np.frombuffer(b"".join(tokens), np.uint8)

        def compute(batch: pa.RecordBatch):
            column = batch.column(at)
            bounds = column.offsets.to_numpy()
            values = column.values.to_numpy()
            texts = []
            for a, b in zip(bounds[:-1], bounds[1:]):
                own = values[a:b]
                size = lengths[own]
                shift = starts[own] - (np.cumsum(size) - size)
                texts.append(joined[np.arange(size.sum()) + np.repeat(shift, size)].tobytes())
            return [pa.array(texts, pa.binary(), mask=column.is_null().to_numpy(zero_copy_only=False))]

        return compute

    return add_columns(df, f"`{decoded}` binary", start)
