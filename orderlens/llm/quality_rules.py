"""Quality rules: repetition, symbols, and distance from how a language is usually written.

A document's histograms of character classes and of common words are compared
with those of each language in the corpus by the Jensen-Shannon distance. The
counts of every document are one row of numbers; the references are their
sums, so the texts are read once. Only SQL functions run on the texts.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from .tasks import keep

#: Frequent function words of each language.
COMMON_WORDS = {
    "en": "the of and to in is that for it was with as on be at by this are from or an have not they which",
    "fr": "de la le et les des en un une du dans est que pour qui sur pas par au plus ce il elle ne se",
    "de": "der die und das den von zu mit sich des auf ist im dem nicht ein eine als auch es an er so dass",
    "es": "el la de que y en los del se las por un para con no una su al lo como más pero sus le ya",
}

#: Character classes, as Java patterns; letters outside them and other signs are the last two bins.
CHARACTER_CLASSES = {
    "lower": r"\p{Ll}+",
    "upper": r"\p{Lu}+",
    "digits": r"\p{Nd}+",
    "marks": r"[.,;:!?'\"()-]+",
}

MIN_WORDS = 50
MAX_REPEATED = 0.5
#: Distance (0 to 1) beyond which a document is not written like any language of the corpus.
MAX_DISTANCE = 0.3

_SPACE = r"[ \t-\r]+"


def _without(text: Column, pattern: str) -> Column:
    """The number of characters that matches of ``pattern`` take."""
    return F.length(text) - F.length(F.regexp_replace(text, pattern, ""))


def _any_of(words: str):
    known = words.split()
    return lambda word: word.isin(known)


def measure(df: DataFrame, text: str = "text") -> DataFrame:
    """Add the counts that the rules need; a null text counts as empty.

    Three-word windows are hashed; equal neighbours in sorted order are
    repeated ones. Each of their places covers three words, less those that
    the next such place covers as well.
    """
    t = F.col("_text")
    lines = F.filter(F.split(t, "\n", -1), lambda line: line.rlike(r"[^ \t-\r]"))
    df = df.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    df = df.withColumns({"_words": F.regexp_extract_all(t, F.lit(r"[^ \t-\r]+"), F.lit(0)), "_lines": lines})
    windows = F.expr(
        """CASE WHEN size(_words) < 3 THEN array() ELSE
        transform(sequence(0, size(_words) - 3), i -> xxhash64(_words[i], _words[i + 1], _words[i + 2])) END"""
    )
    df = df.withColumns({"_windows": windows, "_lower": F.split(F.lower(t), _SPACE, -1)})
    df = df.withColumn(
        "_sorted",
        F.expr(
            """CASE WHEN size(_windows) > size(array_distinct(_windows))
            THEN array_sort(transform(_windows, (h, i) -> struct(h, i))) END"""
        ),
    )
    places = """array_sort(transform(
        filter(_sorted, (e, k) -> e.h <=> get(_sorted, k - 1).h OR e.h <=> get(_sorted, k + 1).h), e -> e.i))"""
    repeated = f"""aggregate({places}, struct(0 AS total, -3 AS last),
        (a, i) -> struct(a.total + least(3, i - a.last) AS total, i AS last), a -> a.total)"""
    counts = {
        "n_words": F.size("_words"),
        "word_chars": F.length(F.regexp_replace(t, _SPACE, "")),
        "n_symbols": _without(t, r"[#*$%&|<>]+"),
        "n_dup_lines": F.size("_lines") - F.size(F.array_distinct("_lines")),
        "n_repeat_words": F.coalesce(F.expr(repeated), F.lit(0)),
    }
    counts |= {f"_class_{name}": _without(t, pattern) for name, pattern in CHARACTER_CLASSES.items()}
    counts |= {
        f"_common_{lang}": F.size(F.filter("_lower", _any_of(own)))
        for lang, own in COMMON_WORDS.items()
    }
    df = df.withColumns({name: value.cast("long") for name, value in counts.items()})
    return df.drop("_text", "_words", "_lines", "_windows", "_lower", "_sorted")


def _histograms() -> list[list[Column]]:
    """Both histograms of a row of counts; each has a bin for the rest."""
    classes = [F.col(f"_class_{name}") for name in CHARACTER_CLASSES]
    common = [F.col(f"_common_{lang}") for lang in COMMON_WORDS]
    rest = [F.greatest(F.col(total) - sum(bins), F.lit(0)) for total, bins in (("word_chars", classes), ("n_words", common))]
    return [classes + rest[:1], common + rest[1:]]


def distance(shares: str, reference: list[float]) -> Column:
    """The Jensen-Shannon distance (base 2) of a column of shares from fixed shares."""

    def term(p: Column, q: Column) -> Column:
        middle = (p + q) / 2
        own = F.when(p > 0, p * F.log2(p / middle)).otherwise(0.0)
        return own + F.when(q > 0, q * F.log2(q / middle)).otherwise(0.0)

    terms = F.zip_with(shares, F.array(*map(F.lit, reference)), term)
    return F.sqrt(F.greatest(F.aggregate(terms, F.lit(0.0), lambda total, x: total + x) / 2, F.lit(0.0)))


def apply_rules(
    df: DataFrame,
    text: str = "text",
    lang: str = "lang",
    min_words: int = MIN_WORDS,
    max_repeated: float = MAX_REPEATED,
    max_distance: float = MAX_DISTANCE,
) -> DataFrame:
    """Replace column ``text`` by the counts of each whole text and the verdict on it.

    New columns: ``n_words``, ``word_chars``, ``n_symbols``, ``n_dup_lines``,
    ``n_repeat_words``, ``base_failed`` (fewer than ``min_words`` words, or
    too many repeated ones), ``distance`` and ``kept``. ``distance`` is the
    larger of both histograms' distances from the nearest language; it is
    null for short documents, whose histograms say little, and when no row
    has a language to learn from. A null text counts as empty and fails.
    Every row is judged by itself; other columns stay, but one with a new
    column's name is replaced.
    """
    failed = (F.col("n_words") < min_words) | (F.col("n_repeat_words") > max_repeated * F.col("n_words"))
    table = keep(measure(df, text).drop(text).withColumn("base_failed", failed), "quality_counts")
    histograms = _histograms()
    names = [f"_{h}_{i}" for h, bins in enumerate(histograms) for i in range(len(bins))]
    sums = [F.sum(b).alias(n) for b, n in zip([b for bins in histograms for b in bins], names)]
    usual = table.where(~F.col("base_failed") & F.col(lang).isNotNull()).groupBy(lang).agg(*sums).collect()
    nearest = []
    for row in usual:  # one per language
        parts = []
        for h, bins in enumerate(histograms):
            own = [row[f"_{h}_{i}"] for i in range(len(bins))]
            parts.append(distance(f"_shares_{h}", [n / max(sum(own), 1) for n in own]))
        nearest.append(F.greatest(*parts))
    for h, bins in enumerate(histograms):
        total = F.greatest(sum(bins), F.lit(1))
        table = table.withColumn(f"_shares_{h}", F.array(*(b / total for b in bins)))
    found = F.least(*nearest) if len(nearest) > 1 else (nearest or [F.lit(None).cast("double")])[0]
    table = table.withColumn("distance", F.when(F.col("n_words") >= min_words, found))
    table = table.withColumn("kept", ~F.col("base_failed") & F.coalesce(F.col("distance") <= max_distance, F.lit(True)))
    return table.drop(*(c for c in table.columns if c.startswith(("_class_", "_common_", "_shares_"))))
