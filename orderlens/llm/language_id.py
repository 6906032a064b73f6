"""Language identification by cross-parsing entropy.

A suffix automaton of a language's words answers how far the next part of a
word occurs in that language. Parsing a text greedily into such longest
matches takes few phrases in its own language and many in others; the language
with the fewest phrases per letter wins. The words of all labelled texts are
counted to tell which belong to a language.
"""

from __future__ import annotations

import random
import re
from array import array
from collections.abc import Iterable

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tasks import add_columns, keep
from .text import LOWER, by_document, chunks, split_words

#: A task forgets its words beyond this number, which bounds its memory.
MOST_WORDS = 300_000

#: A word belongs to a language if it is at least one in this many of the words in all its texts.
#: Rarer ones are often names, slips and foreign words.
WORDS_PER_USE = 50_000
#: A text is in a language if it takes at most this share of the phrases that random letters take.
#: Texts in their own language take about a third; those in others half, often far more.
KNOWN_SHARE = 0.6

#: Bytes of ASCII letters and of non-ASCII characters.
_LETTER_BYTES = ((np.arange(256) >= 97) & (np.arange(256) <= 122)) | (np.arange(256) >= 128)


def suffix_automaton(words: Iterable[str]) -> dict[int, int]:
    """Transitions of the automaton that accepts every substring of each word, from state 0.

    A transition's key holds the state above the lowest 21 bits and the character's number in them.
    """
    moves, link, length = [{}], [-1], [0]

    def copy_of(at: int, char: int) -> int:
        """The state for the matches that end behind ``at`` and ``char``, split off if longer ones share it."""
        other = moves[at][char]
        if length[at] + 1 == length[other]:
            return other
        copy = len(moves)
        moves.append(dict(moves[other]))
        length.append(length[at] + 1)
        link.append(link[other])
        link[other] = copy
        while at >= 0 and moves[at].get(char) == other:
            moves[at][char] = copy
            at = link[at]
        return copy

    for word in words:
        last = 0
        for char in map(ord, word):
            if char in moves[last]:
                last = copy_of(last, char)
                continue
            state, at = len(moves), last
            moves.append({})
            length.append(length[last] + 1)
            link.append(0)
            while at >= 0 and char not in moves[at]:
                moves[at][char] = state
                at = link[at]
            if at >= 0:
                link[state] = copy_of(at, char)
            last = state
    return {state << 21 | char: to for state, own in enumerate(moves) for char, to in own.items()}


def phrases(automaton: dict[int, int], text: str) -> int:
    """The number of longest matches that ``text`` is parsed into; an unknown character is one."""
    state, count = 0, 1
    for char in map(ord, text):
        to = automaton.get(state << 21 | char)
        if to is None:
            count += state > 0
            to = automaton.get(char)
            if to is None:
                count += 1
                to = 0
        state = to
    return count


def letters(text: str) -> str:
    """Words of letters in lower case, each between single spaces."""
    return f" {' '.join(re.findall(r'[^\W\d_]+', text.lower()))} "


def most_phrases(automaton: dict[int, int]) -> float:
    """The phrases per letter up to which a text counts as one in the automaton's language."""
    pick = random.Random(1)
    known = sorted(chr(key) for key in automaton if key < 1 << 21 and key != ord(" "))
    if not known:
        return 0.0
    words = ["".join(pick.choices(known, k=6)) for _ in range(500)]
    return KNOWN_SHARE * sum(phrases(automaton, f" {word} ") for word in words) / (6 * len(words))


def _pieces(data: np.ndarray, offsets: np.ndarray) -> tuple[pa.DictionaryArray, np.ndarray]:
    """The runs of letters of a chunk of texts in lower case, and where each text's runs begin."""
    words = split_words(LOWER[data], offsets, _LETTER_BYTES)
    ends = np.stack([words.starts, words.ends], 1).ravel()
    pieces = pa.LargeBinaryArray.from_buffers(
        pa.large_binary(),
        max(len(ends) - 1, 0),
        [None, pa.py_buffer(ends.astype(np.int64)), pa.py_buffer(np.ascontiguousarray(words.data))],
    )
    return pieces.take(pa.array(np.arange(0, len(pieces), 2))).dictionary_encode(), words.first


def count_words(labelled: DataFrame) -> DataFrame:
    """How often each word occurs in all texts of each ``lang``: lang, word (UTF-8 bytes) and n."""

    def count(batches):
        for batch in batches:
            langs = batch.column(0).dictionary_encode()
            for row, data, offsets in chunks(batch.column(1)):
                found, first = _pieces(data, offsets)
                size = max(len(found.dictionary), 1)
                own = np.repeat(langs.indices.to_numpy()[row : row + len(first) - 1].astype(np.int64), np.diff(first))
                pairs, n = np.unique(own * size + found.indices.to_numpy(), return_counts=True)
                columns = [langs.dictionary.take(pa.array(pairs // size)), found.dictionary.take(pa.array(pairs % size))]
                yield pa.RecordBatch.from_arrays([columns[0], columns[1].cast(pa.binary()), pa.array(n)], ["lang", "word", "n"])

    texts = labelled.where(F.col("lang").isNotNull() & F.col("text").isNotNull()).select("lang", "text")
    return texts.mapInArrow(count, "lang string, word binary, n long").groupBy("lang", "word").agg(F.sum("n").alias("n"))


def learn(labelled: DataFrame) -> dict[str, dict[int, int]]:
    """A suffix automaton per value of ``lang``, of the words that belong to the language.

    Every word of every text with a language counts; see :data:`WORDS_PER_USE`.
    """
    counts = keep(count_words(labelled), "language_words")
    totals = counts.groupBy("lang").agg(F.sum("n").alias("total"))
    usual = counts.join(totals, "lang").where(F.col("n") * WORDS_PER_USE >= F.col("total"))
    words: dict[str, set[str]] = {}
    for lang, word in usual.select("lang", "word").collect():  # WORDS_PER_USE per language at most
        words.setdefault(lang, set()).add(letters(bytes(word).decode()))
    return {lang: suffix_automaton(sorted(own)) for lang, own in sorted(words.items())}


def identify(df: DataFrame, automata: dict[str, dict[int, int]], text: str = "text") -> DataFrame:
    """Add ``lang_pred``, ``score`` and ``is_known`` for each whole text.

    ``und`` with score 0 stands for a null text, one without letters, or
    when no language was learned. Otherwise ``score`` says how many phrases
    the best language saves against the second best (0 to 1; 1 if there is
    only one). Of equal languages the first by name wins. ``is_known`` tells
    whether the text takes few enough phrases per letter to be in that
    language at all; short texts, whose counts vary more, may take some more.
    Every row is read by itself; other columns stay, but one with a new column's name is
    replaced.
    """
    shared = df.sparkSession.sparkContext.broadcast(automata)
    limits = np.array([most_phrases(automaton) for automaton in automata.values()])
    at = df.columns.index(text)

    def start():
        names, parsers = list(shared.value), list(shared.value.values())
        codes: dict[bytes, int] = {}
        rows = array("i")

        def numbers(words) -> np.ndarray:
            """Letters and phrases per language of each distinct word, computed once."""
            if len(codes) > MOST_WORDS:
                codes.clear()
                del rows[:]
            for word in words:
                if word not in codes:
                    codes[word] = len(codes)
                    own = letters(word.decode())
                    n = sum(map(str.isalpha, own))
                    rows.extend([n, *(phrases(p, own) if n else 0 for p in parsers)])
            at = np.fromiter(map(codes.__getitem__, words), np.int64, len(words))
            return np.array(rows, np.int64).reshape(-1, len(names) + 1)[at]

        def compute(batch: pa.RecordBatch):
            best, score, is_known = [], [], []
            for _, data, offsets in chunks(batch.column(at)):
                found, first = _pieces(data, offsets)
                values = numbers(found.dictionary.to_pylist())[found.indices.to_numpy()]
                total = np.stack([by_document(column, first) for column in values.T], 1)
                sure = (total[:, 0] > 0) & bool(names)
                counts = total[:, 1:]
                if names:
                    least = np.sort(counts, axis=1)[:, :2]
                    saved = 1 - least[:, 0] / np.maximum(least[:, 1], 1) if len(names) > 1 else np.ones(len(counts))
                    best += np.where(sure, np.array(names)[np.argmin(counts, axis=1)], "und").tolist()
                    score += np.where(sure, saved, 0.0).tolist()
                    most = limits[np.argmin(counts, axis=1)] * total[:, 0] + np.sqrt(total[:, 0])
                    is_known += (sure & (least[:, 0] <= most)).tolist()
                else:
                    best += ["und"] * len(total)
                    score += [0.0] * len(total)
                    is_known += [False] * len(total)
            return [pa.array(best, pa.string()), pa.array(score, pa.float64()), pa.array(is_known, pa.bool_())]

        return compute

    return add_columns(df, "lang_pred string, score double, is_known boolean", start)
