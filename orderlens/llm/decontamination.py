"""Finding benchmark passages in training documents with suffix arrays.

Each task sorts the word suffixes of its documents, to the depth of one
window, and finds every window of the benchmark by binary search. Suffixes
whose next words do not all occur in the benchmark cannot hold a window and
are left out of the array.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tasks import add_columns
from .text import ALNUM, LOWER, chunks, hash_words, split_words

#: Benchmark text sent to the executors at once; a larger benchmark is searched in several passes.
BLOCK_CHARS = 50_000_000


def benchmark_windows(texts: list[str | None], size: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Word hashes of the texts, and their windows as word numbers: (vocabulary, windows, lengths, item).

    A text with fewer than ``size`` words is one window; a text without
    words has none. Word numbers start at 1; 0 fills short windows.
    """
    rows, lengths, items = [np.zeros((0, size), np.int64)], [], []
    hashes, firsts, base = [], [0], 0
    for _, data, offsets in chunks(pa.array(texts, pa.string())):
        words = split_words(LOWER[data], offsets, ALNUM)
        hashes.append(hash_words(words))
        firsts += (words.first[1:] + base).tolist()
        base = firsts[-1]
    vocabulary, numbers = np.unique(np.concatenate([np.zeros(0, np.uint64), *hashes]), return_inverse=True)
    for item, (a, b) in enumerate(zip(firsts[:-1], firsts[1:])):
        own = numbers[a:b] + 1
        if 0 < len(own) < size:
            rows.append(np.pad(own, (0, size - len(own)))[None])
        elif len(own):
            rows.append(np.lib.stride_tricks.sliding_window_view(own, size))
        new = len(rows[-1]) if len(own) else 0
        lengths += [min(len(own), size)] * new
        items += [item] * new
    return vocabulary, np.concatenate(rows), np.array(lengths, np.int64), np.array(items, np.int64)


def as_keys(numbers: np.ndarray) -> np.ndarray:
    """Rows of word numbers as byte strings that sort like the rows."""
    big = np.ascontiguousarray(numbers, ">u4")
    return big.view(f"S{4 * big.shape[1]}").ravel()


class SuffixArray:
    """The sorted suffixes of a chunk of documents, cut to the longest window."""

    def __init__(self, numbers: np.ndarray, first: np.ndarray, shortest: int, depth: int):
        n = len(numbers)
        stops = np.zeros(n + 1, bool)
        stops[:-1] = numbers == 0
        ends = np.zeros(n + 1, bool)
        ends[first[1:]] = True
        # The next place that is outside the benchmark's vocabulary or in another document.
        places = np.arange(n + 1)
        unknown = np.minimum.accumulate(np.where(stops, places, n)[::-1])[::-1]
        beyond = np.minimum.accumulate(np.where(ends, places, n)[::-1])[::-1]
        reach = np.minimum(unknown[:-1], beyond[1:]) - places[:-1]
        at = np.flatnonzero(reach >= shortest)
        steps = np.arange(depth)
        rows = np.where(steps < reach[at, None], numbers[np.minimum(at[:, None] + steps, n - 1)], 0)
        keys = as_keys(rows)
        order = np.argsort(keys, kind="stable")
        self.keys, self.places = keys[order], at[order]

    def interval(self, windows: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """For each window, the range of suffixes that begin with it."""
        above = np.where(np.arange(windows.shape[1]) < lengths[:, None], windows, 0xFFFFFFFF)
        last = np.searchsorted(self.keys, as_keys(above), side="right")
        return np.searchsorted(self.keys, as_keys(windows), side="left"), last


def _search(df: DataFrame, texts: list, names: list, size: int, text: str) -> DataFrame:
    shared = df.sparkSession.sparkContext.broadcast((benchmark_windows(texts, size), names))
    at, earlier, found = (df.columns.index(c) for c in (text, "_hit", "items"))

    def start():
        (vocabulary, windows, lengths, items), names = shared.value
        shortest = int(lengths.min(initial=size))

        def hits(numbers: np.ndarray, first: np.ndarray) -> tuple[np.ndarray, list[set]]:
            covered, leaks = np.zeros(len(numbers) + 1, np.int64), [set() for _ in first[1:]]
            if len(numbers) and len(windows):
                suffixes = SuffixArray(numbers, first, shortest, size)
                low, high = suffixes.interval(windows, lengths)
                for w in np.flatnonzero(high > low).tolist():
                    places = suffixes.places[low[w] : high[w]]
                    covered[places] += 1
                    np.subtract.at(covered, places + lengths[w], 1)
                    if (name := names[items[w]]) is not None:
                        for d in np.unique(np.searchsorted(first, places, side="right") - 1).tolist():
                            leaks[d].add(name)
            return np.cumsum(covered[:-1]) > 0, leaks

        def compute(batch: pa.RecordBatch):
            n_words, n_hit, longest, bits, leaked = [], [], [], [], []
            before = zip(batch.column(earlier).to_pylist(), batch.column(found).to_pylist())
            for _, data, offsets in chunks(batch.column(at)):
                words = split_words(LOWER[data], offsets, ALNUM)
                values = hash_words(words)
                near = np.minimum(np.searchsorted(vocabulary, values), max(len(vocabulary) - 1, 0))
                known = vocabulary[near] == values if len(vocabulary) else np.zeros(len(values), bool)
                hit, leaks = hits(np.where(known, near + 1, 0), words.first)
                for d, (a, b) in enumerate(zip(words.first[:-1], words.first[1:])):
                    old, old_items = next(before)
                    own = hit[a:b]
                    if old:
                        own |= np.unpackbits(np.frombuffer(old, np.uint8), count=b - a).astype(bool)
                    any_hit = bool(own.any())
                    bits.append(np.packbits(own).tobytes() if any_hit else None)
                    edges = np.flatnonzero(np.diff(np.concatenate([[0], own, [0]]))) if any_hit else np.zeros(2, int)
                    longest.append(int((edges[1::2] - edges[::2]).max()))
                    n_words.append(int(b - a))
                    n_hit.append(int(own.sum()))
                    leaked.append(sorted(leaks[d].union(old_items)))
            whole = [pa.array(x, pa.int64()) for x in (n_words, n_hit, longest)]
            return [*whole, pa.array(leaked, pa.list_(pa.string())), pa.array(bits, pa.binary())]

        return compute

    return add_columns(df, "n_words long, n_hit long, longest long, items array<string>, _hit binary", start)


def find_leaks(
    df: DataFrame, benchmark: DataFrame, size: int = 10, text: str = "text", block_chars: int = BLOCK_CHARS
) -> DataFrame:
    """Add what each whole text holds of the benchmark's windows of ``size`` words.

    New columns: ``n_words``; ``n_hit``, the words inside any occurring
    window; ``longest``, the longest verbatim run of such words; ``items``,
    the ids of the items with occurring windows, sorted as strings. Words
    are runs of digits, letters and non-ASCII characters, with A-Z in lower
    case. A null or empty text has no words. Items without an id mark words
    but are not listed. An empty benchmark marks nothing. Repeated rows are
    each searched; other columns stay, but one with a new column's name is
    replaced.
    """
    items = benchmark.select(F.col("item_id").cast("string"), "text")
    chars = items.agg(F.sum(F.length("text"))).first()[0] or 0
    blocks = chars // block_chars + 1
    block = F.pmod(F.xxhash64("item_id", "text"), F.lit(blocks))
    df = df.withColumns({"_hit": F.lit(None).cast("binary"), "items": F.array().cast("array<string>")})
    for k in range(blocks):
        rows = items.where(block == k).collect()  # at most about ``block_chars`` characters
        df = _search(df, [r["text"] for r in rows], [r["item_id"] for r in rows], size, text)
    return df.drop("_hit")
