"""Licence notices and identifier tags in documents.

One Aho-Corasick automaton finds notice phrases and identifier tags in the
words of a text. What follows a tag is a licence expression with ``and``,
``or`` and ``with``, which a shunting-yard parser evaluates.
"""

from __future__ import annotations

import re

import ahocorasick
import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame

from .tasks import add_columns
from .text import ALNUM, LOWER, flat

#: Phrases whose every place is counted, and their labels.
BASE_PHRASES = {"cc by": "cc-by", "general public license": "gpl", "all rights reserved": "reserved"}

#: Notice phrases, as words in lower case, and the licence each names.
NOTICES = {
    "mit license": "mit",
    "permission is hereby granted free of charge": "mit",
    "apache license": "apache-2.0",
    "bsd license": "bsd",
    "redistribution and use in source and binary forms": "bsd",
    "isc license": "isc",
    "mozilla public license": "mpl-2.0",
    "eclipse public license": "epl-2.0",
    "lesser general public license": "lgpl",
    "affero general public license": "agpl",
    "general public license version 2": "gpl-2.0",
    "general public license version 3": "gpl-3.0",
    "cc by sa": "cc-by-sa",
    "cc by nc": "cc-by-nc",
    "cc by nd": "cc-by-nd",
    "creative commons attribution": "cc-by",
    "cc0": "cc0",
    "public domain": "public-domain",
    "the unlicense": "unlicense",
    "proprietary and confidential": "proprietary",
}

TAG = "spdx license identifier"
_EXPRESSION = re.compile(r"SPDX-License-Identifier:[ \t]*([A-Za-z0-9.+() \t-]+)", re.IGNORECASE)

#: How far a licence restricts reuse, by the start of its name; the first that fits counts.
RESTRICTION = {
    "cc0": 0.1, "public-domain": 0.1, "unlicense": 0.1, "mit": 0.2, "isc": 0.2, "bsd": 0.2, "apache": 0.2,
    "cc-by-sa": 0.6, "cc-by-nc": 0.9, "cc-by-nd": 0.9, "cc-by": 0.3, "mpl": 0.5, "epl": 0.5, "lgpl": 0.5,
    "gpl": 0.7, "agpl": 0.8, "reserved": 1.0, "proprietary": 1.0,
}
_OPERATORS = {"or": 1, "and": 2, "with": 3}


def restriction(name: str) -> float:
    """From 0 (free) to 1 (no reuse); 0.5 for an unknown licence."""
    return next((value for start, value in RESTRICTION.items() if name.startswith(start)), 0.5)


def evaluate(expression: str) -> tuple[set[str], float]:
    """The licences of an expression and its restriction.

    ``or`` leaves the choice, so the freer side counts; ``and`` binds to
    both; ``with`` adds an exception, which frees the licence by 0.2. Parsing
    stops at the first word that does not fit, as prose may follow.
    """
    values: list[float] = []
    waiting: list[str] = []
    names: set[str] = set()

    def apply() -> None:
        operator, right = waiting.pop(), values.pop()
        left = values.pop()
        values.append({"or": min, "and": max, "with": lambda a, _: round(max(a - 0.2, 0.1), 1)}[operator](left, right))

    want_name = True
    for token in re.findall(r"[()]|[^\s()]+", expression.lower()):
        if want_name and token == "(":
            waiting.append(token)
        elif want_name and token not in _OPERATORS and token != ")":
            token = token.rstrip(".")
            if waiting[-1:] != ["with"]:
                names.add(token)
            values.append(restriction(token))
            want_name = False
        elif not want_name and token == ")" and "(" in waiting:
            while waiting[-1] != "(":
                apply()
            waiting.pop()
        elif not want_name and token in _OPERATORS:
            while waiting and waiting[-1] != "(" and _OPERATORS[waiting[-1]] >= _OPERATORS[token]:
                apply()
            waiting.append(token)
            want_name = True
        else:
            break
    if want_name and waiting and waiting[-1] != "(":
        waiting.pop()  # an operator without a right side
    while waiting:
        if waiting[-1] == "(":
            waiting.pop()
        else:
            apply()
    return names, values[0] if values else 0.0


def automaton(phrases) -> ahocorasick.Automaton:
    """Finds phrases of whole words in words joined by single spaces."""
    found = ahocorasick.Automaton()
    for phrase in phrases:
        found.add_word(f" {phrase} ", phrase)
    found.make_automaton()
    return found


def scan(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the licence notices of each whole text.

    New columns: ``n_words``; ``n_base``, ``first_word`` and ``last_word``,
    the number of places of :data:`BASE_PHRASES` and the words at which the
    first and last begin (null without any); ``base_labels``; ``labels``,
    with those of notices and tags; ``score``, the restriction of all
    licences together, 0 without any. Label lists are sorted and
    comma-joined. A null or empty text has no words and no labels. Every row
    is read by itself; other columns stay, but one with a new column's name
    is replaced.
    """
    at = df.columns.index(text)
    to_words = bytes(np.where(ALNUM[LOWER], LOWER, 32).astype(np.uint8))

    def start():
        find = automaton({**BASE_PHRASES, **NOTICES, TAG: ""}).iter

        def scan_one(raw: bytes) -> tuple:
            words = raw.translate(to_words).split()
            joined = f" {b' '.join(words).decode('latin-1')} "
            places, base, labels, bound = [], set(), set(), []
            tagged, last, spaces = False, 0, 0  # how many spaces there are before character ``last``
            for end, phrase in find(joined):
                if phrase in BASE_PHRASES:
                    begin = end - len(phrase)
                    between = joined.count(" ", min(last, begin), max(last, begin))
                    last, spaces = begin, spaces + (between if begin >= last else -between)
                    places.append(spaces - 1)
                    base.add(BASE_PHRASES[phrase])
                elif phrase == TAG:
                    tagged = True
                else:
                    labels.add(NOTICES[phrase])
                    bound.append(restriction(NOTICES[phrase]))
            for expression in set(_EXPRESSION.findall(raw.decode())) if tagged else ():
                names, value = evaluate(expression)
                labels |= names
                bound.append(value)
            score = max([*bound, *map(restriction, base)], default=0.0)
            spans = (min(places), max(places)) if places else (None, None)
            return len(words), len(places), *spans, ",".join(sorted(base)), ",".join(sorted(base | labels)), score

        kinds = [pa.int64()] * 4 + [pa.string()] * 2 + [pa.float64()]

        def compute(batch: pa.RecordBatch):
            data, offsets = flat(batch.column(at))
            view = memoryview(data)
            rows = [scan_one(bytes(view[a:b])) for a, b in zip(offsets[:-1].tolist(), offsets[1:].tolist())]
            return [pa.array(values, kind) for values, kind in zip(zip(*rows), kinds)]

        return compute

    fields = (
        "n_words long, n_base long, first_word long, last_word long, base_labels string, labels string, score double"
    )
    return add_columns(df, fields, start)
