"""Vectorised text kernels shared by the corpus operators.

The operators read Arrow batches inside Spark tasks. A batch's texts are
looked at as one flat byte array with document offsets, so that splitting,
hashing and windowing words cost a few NumPy passes instead of a Python loop
per word. Work is cut into chunks of a few megabytes, which bounds the memory
of a task whatever the length of its texts; a text is never cut.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa

CHUNK_BYTES = 2_000_000

_BYTES = np.arange(256)
#: ASCII upper case to lower case; every other byte stays.
LOWER = np.where((_BYTES >= 65) & (_BYTES <= 90), _BYTES + 32, _BYTES).astype(np.uint8)
#: Digits, lower-case letters and every byte of a non-ASCII character.
ALNUM = ((_BYTES >= 48) & (_BYTES <= 57)) | ((_BYTES >= 97) & (_BYTES <= 122)) | (_BYTES >= 128)
#: Everything but the space and the control characters 9 to 13.
NON_SPACE = ~((_BYTES == 32) | ((_BYTES >= 9) & (_BYTES <= 13)))


def mix(x: np.ndarray) -> np.ndarray:
    """Scramble 64-bit values so that every input bit reaches every output bit."""
    x = x ^ (x >> np.uint64(30))
    x = x * np.uint64(0xBF58476D1CE4E5B9)
    x = x ^ (x >> np.uint64(27))
    x = x * np.uint64(0x94D049BB133111EB)
    return x ^ (x >> np.uint64(31))


_CODES = mix((np.arange(1, 257, dtype=np.uint64)) * np.uint64(0x9E3779B97F4A7C15))
_BASE = np.uint64(0xD6E8FEB86659FD93)


def powers(n: int) -> np.ndarray:
    """The first n powers of the hash base, modulo 2**64."""
    out = np.full(n, _BASE, dtype=np.uint64)
    out[:1] = 1
    return np.multiply.accumulate(out)


@dataclass
class Words:
    """Words of a chunk of documents: byte ranges, and where each document's words begin."""

    data: np.ndarray
    starts: np.ndarray
    ends: np.ndarray
    first: np.ndarray  # first[d] : first[d + 1] are the words of document d

    @property
    def counts(self) -> np.ndarray:
        return np.diff(self.first)

    @property
    def doc(self) -> np.ndarray:
        """The document of each word, counted within the chunk."""
        return np.repeat(np.arange(len(self.first) - 1), self.counts)

    def text(self, i: int) -> bytes:
        return self.data[self.starts[i] : self.ends[i]].tobytes()


def flat(column: pa.Array) -> tuple[np.ndarray, np.ndarray]:
    """The bytes of a string or binary column and its len + 1 offsets; null counts as empty."""
    column = column.cast(pa.large_binary())
    if column.null_count:
        column = column.fill_null(b"")
    _, offsets, data = column.buffers()
    n = len(column)
    if n == 0:
        return np.zeros(0, np.uint8), np.zeros(1, np.int64)
    at = np.frombuffer(offsets, np.int64)[column.offset : column.offset + n + 1]
    raw = np.frombuffer(data, np.uint8) if data is not None and data.size else np.zeros(0, np.uint8)
    return raw[at[0] : at[-1]], at - at[0]


def chunks(column: pa.Array, size: int = CHUNK_BYTES) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Cut a column into runs of whole texts of about ``size`` bytes: (first row, bytes, offsets)."""
    data, offsets = flat(column)
    row, n = 0, len(offsets) - 1
    while row < n:
        end = int(np.searchsorted(offsets, offsets[row] + size, side="right")) - 1
        end = min(max(end, row + 1), n)
        yield row, data[offsets[row] : offsets[end]], offsets[row : end + 1] - offsets[row]
        row = end


def split_words(data: np.ndarray, offsets: np.ndarray, letters: np.ndarray) -> Words:
    """Maximal runs of bytes in the class ``letters``, none across two documents."""
    inside = letters[data]
    opens, closes = inside.copy(), inside.copy()
    opens[1:] &= ~inside[:-1]
    closes[:-1] &= ~inside[1:]
    bounds = offsets[:-1][np.diff(offsets) > 0]
    opens[bounds] = inside[bounds]
    lasts = offsets[1:][np.diff(offsets) > 0] - 1
    closes[lasts] = inside[lasts]
    starts = np.flatnonzero(opens)
    return Words(data, starts, np.flatnonzero(closes) + 1, np.searchsorted(starts, offsets))


def hash_words(words: Words) -> np.ndarray:
    """A 64-bit hash of each word's bytes."""
    if not len(words.starts):
        return np.zeros(0, np.uint64)
    lengths = words.ends - words.starts
    ranks = np.arange(lengths.sum()) - np.repeat(np.cumsum(lengths) - lengths, lengths)
    at = ranks + np.repeat(words.starts, lengths)
    terms = _CODES[words.data[at]] * powers(int(lengths.max()))[ranks]
    sums = np.add.reduceat(terms, np.cumsum(lengths) - lengths)
    return mix(sums + lengths.astype(np.uint64))


def hash_runs(hashes: np.ndarray, n: int) -> np.ndarray:
    """A hash of each run of n consecutive values; the last n - 1 places have none."""
    size = len(hashes) - n + 1
    if size <= 0:
        return np.zeros(0, np.uint64)
    total = np.zeros(size, np.uint64)
    for k in range(n):
        total = mix(total + hashes[k : k + size] * np.uint64(2 * k + 3))
    return total


def ranges(starts: np.ndarray, sizes: np.ndarray) -> np.ndarray:
    """All places of the ranges that begin at ``starts``, one range after another."""
    return np.arange(sizes.sum()) + np.repeat(starts - (np.cumsum(sizes) - sizes), sizes)


def by_document(values: np.ndarray, first: np.ndarray) -> np.ndarray:
    """Sum values over each document's slice; documents without values get 0."""
    total = np.concatenate([[0], np.cumsum(values, dtype=np.int64)])
    return total[first[1:]] - total[first[:-1]]


#: White space beyond ASCII, in UTF-8.
_WIDE_SPACE = {c.encode() for c in "\x85\xa0\u1680\u2028\u2029\u202f\u205f\u3000" + "".join(map(chr, range(0x2000, 0x200B)))}


def segments(data: np.ndarray, offsets: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Cut texts in front of white space that follows a word: bounds, and each text's first segment.

    Tokenizers that treat white space and words apart never join bytes
    across such a bound, so distinct segments can be encoded once.
    """
    word = NON_SPACE[data]
    cut = np.zeros(len(data) + 1, bool)
    cut[1:-1] = word[:-1] & ~word[1:]
    for i in np.flatnonzero(cut[1:] & (data >= 128)) + 1:
        if data[max(i - 2, 0) : i].tobytes() in _WIDE_SPACE or data[max(i - 3, 0) : i].tobytes() in _WIDE_SPACE:
            cut[i] = False
    cut[offsets] = True
    bounds = np.flatnonzero(cut)
    return bounds, np.searchsorted(bounds, offsets)
