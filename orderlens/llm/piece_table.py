"""Token ids of distinct text pieces, computed once and looked up in bulk."""

from __future__ import annotations

from collections.abc import Callable

import numpy as np
import pyarrow as pa

#: A task forgets its pieces when they take about this memory.
MOST_BYTES = 64_000_000
#: What a piece takes in the table besides its own bytes and ids.
PIECE_BYTES = 170


class PieceTable:
    """Remembers the ids of pieces (words) and expands sequences of pieces to ids.

    ``encode`` maps a list of new distinct pieces (bytes) to their flat ids
    and the number of ids of each. Texts repeat their words, so most pieces
    cost one lookup.
    """

    def __init__(self, encode: Callable[[list[bytes]], tuple[np.ndarray, np.ndarray]]):
        self._encode = encode
        self._clear()

    def _clear(self) -> None:
        self._codes: dict[bytes, int] = {}
        self._size = 0
        self._ids = np.zeros(0, np.int32)
        self._ends = np.zeros(1, np.int64)

    def expand(self, data: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Flat ids of the pieces ``data[bounds[i]:bounds[i + 1]]``, and the number of ids of each."""
        if self._size > MOST_BYTES:
            self._clear()
        offsets = pa.py_buffer(np.ascontiguousarray(bounds, np.int64))
        buffers = [None, offsets, pa.py_buffer(np.ascontiguousarray(data))]
        column = pa.Array.from_buffers(pa.large_binary(), len(bounds) - 1, buffers).dictionary_encode()
        distinct = column.dictionary.to_pylist()
        codes = self._codes
        new = [p for p in distinct if p not in codes]
        if new:
            ids, counts = self._encode(new)
            codes.update(zip(new, range(len(codes), len(codes) + len(new))))
            self._ids = np.concatenate([self._ids, ids.astype(np.int32)])
            self._ends = np.concatenate([self._ends, self._ends[-1] + np.cumsum(counts)])
            self._size += sum(map(len, new)) + PIECE_BYTES * len(new) + 4 * len(ids)
        found = np.fromiter(map(codes.__getitem__, distinct), np.int64, len(distinct))
        found = found[column.indices.to_numpy()]
        starts = self._ends[found]
        counts = self._ends[found + 1] - starts
        shift = starts - (np.cumsum(counts) - counts)
        return self._ids[np.arange(counts.sum()) + np.repeat(shift, counts)], counts
