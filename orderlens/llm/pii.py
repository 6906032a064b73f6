"""Personal data in documents: fixed formats, and secrets found by boosted trees.

E-mail addresses, IP addresses, card numbers and phone numbers follow fixed
formats. High-recall generators propose further, overlapping spans such as
assigned values and long tokens. Boosted trees judge these by their format
and context; they learn from proposals whose format alone settles what they
are. A threshold calibrated on the half that was set aside picks the spans
that are added. Only DataFrame and SQL functions run on the texts.
"""

from __future__ import annotations

import re

from pyspark.ml.classification import GBTClassifier
from pyspark.ml.functions import array_to_vector, vector_to_array
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from .tasks import keep

#: Java patterns. Possessive repeats keep long texts linear; the look-behinds exclude no match.
EMAIL = r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[ -]?[0-9])++"
PHONE = r"\+[0-9][ ().0-9-]+[0-9]"
ASSIGNED = r"""(?<![A-Za-z_])[A-Za-z_]++ ?[=:] ?"?[A-Za-z0-9_/+.-]{6,}+"""
TOKEN = r"(?<![A-Za-z0-9])(?:(?=[A-Za-z]*+[0-9])[A-Za-z0-9]{8,}+|[A-Za-z]{18,}+)"

_PART = r"0*+(?:25[0-5]|2[0-4][0-9]|1[0-9][0-9]|[0-9]?[0-9]?)"
_DIGITS = "regexp_replace(s.value, '[^0-9]', '')"
_LUHN = f"""aggregate(sequence(1, length({_DIGITS})), 0, (total, i) -> int(total +
    CASE WHEN i % 2 = 1 THEN int(substr({_DIGITS}, -i, 1))
    ELSE (int(substr({_DIGITS}, -i, 1)) * 2) % 10 + int(substr({_DIGITS}, -i, 1)) DIV 5 END)) % 10 = 0"""

#: Kind: its pattern, what a text with a match contains, and the test of a match ``s``.
KINDS = {
    "email": (EMAIL, "@", "true"),
    "ip": (IP, "[0-9]\\.[0-9]", f"s.value RLIKE r'^{_PART}(?:\\.{_PART}){{3}}$'"),
    "card": (CARD, "[0-9]", f"CASE WHEN length({_DIGITS}) BETWEEN 14 AND 19 THEN {_LUHN} ELSE false END"),
    "phone": (PHONE, "\\+[0-9]", f"length({_DIGITS}) BETWEEN 10 AND 15"),
}

#: What the trees see of a proposal ``s``; ``s.before`` holds the characters in front of it.
FEATURES = [
    "length(s.value)",
    "length(regexp_replace(s.value, '[^0-9]', '')) / length(s.value)",
    "length(regexp_replace(s.value, '[^A-Z]', '')) / length(s.value)",
    "length(regexp_replace(s.value, '[^a-z]', '')) / length(s.value)",
    "regexp_count(s.value, '[A-Za-z][0-9]')",
    "int(s.value RLIKE '[=:]')",
    "int(concat(s.before, s.value) RLIKE '(?i)pass|pwd|token|secret|key|auth|credential')",
]
#: Proposals whose format alone says that they are secrets.
SECRET = r"""^AKIA[0-9A-Z]{16}$|^(?i:password|passwd|token|secret|api_?key) ?[=:] ?"?[A-Za-z0-9_/+.-]{12,}$"""

MIN_PRECISION = 0.99

_SPAN = "struct<start:int,end:int,value:string,before:string>"


def _find(df: DataFrame, name: str, pattern: str, needs: str) -> DataFrame:
    """Add the matches of a pattern in ``_text`` as an array of spans with code-point places."""
    hits, parts = f"{name}_hits", f"{name}_parts"
    found = F.regexp_extract_all("_text", F.lit(pattern), F.lit(0))
    df = df.withColumn(hits, F.when(F.col("_text").rlike(needs), found).otherwise(F.array().cast("array<string>")))
    df = df.withColumn(parts, F.when(F.size(hits) > 0, F.split("_text", pattern, -1)))
    spans = f"""CASE WHEN size({hits}) > 0 THEN aggregate(sequence(0, size({hits}) - 1),
        struct(0 AS at, cast(array() AS array<{_SPAN}>) AS spans),
        (a, i) -> struct(
          a.at + length({parts}[i]) + length({hits}[i]) AS at,
          array_append(a.spans, struct(a.at + length({parts}[i]) AS start, a.at + length({parts}[i]) + length({hits}[i]) AS end,
            {hits}[i] AS value, right({parts}[i], 16) AS before)) AS spans),
        a -> a.spans) ELSE cast(array() AS array<{_SPAN}>) END"""
    return df.withColumn(name, F.expr(spans)).drop(hits, parts)


def propose(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``_base``, the spans of fixed formats, and ``_more``, the proposals with features and label.

    A label is 1 for a secret by its format, null for a proposal that
    overlaps a base span, and 0 otherwise.
    """
    df = df.withColumn("_text", F.coalesce(F.col(text), F.lit("")))
    for kind, (pattern, needs, _) in KINDS.items():
        df = _find(df, f"_{kind}", pattern, needs)
    for name, pattern, needs in (("_assigned", ASSIGNED, "[=:]"), ("_token", TOKEN, "[0-9]|[A-Za-z]{18}")):
        df = _find(df, name, pattern, needs)
    base = [
        f"transform(filter(_{kind}, s -> {test}), s -> struct(s.start, {rank} AS rank, s.end, '{kind}' AS kind))"
        for rank, (kind, (_, _, test)) in enumerate(KINDS.items())
    ]
    df = df.withColumn("_base", F.expr(f"array_sort(concat({', '.join(base)}))"))
    features = ", ".join(f"double({f})" for f in FEATURES)
    more = f"""transform(concat(_assigned, _token), s -> struct(s.start, s.end, array({features}) AS features,
        CASE WHEN exists(_base, b -> b.start < s.end AND s.start < b.end) THEN NULL
        ELSE int(s.value RLIKE r'{SECRET}') END AS label))"""
    df = df.withColumn("_more", F.expr(more))
    return df.drop("_text", "_assigned", "_token", *(f"_{kind}" for kind in KINDS))


def tree_sql(lines: list[str], features: str) -> str:
    """A tree's printed form as nested CASE expressions; takes the lines it has read."""
    line = lines.pop(0).strip()
    if leaf := re.fullmatch(r"Predict: (\S+)", line):
        return f"double('{leaf[1]}')"
    number, limit = re.fullmatch(r"If \(feature (\d+) <= (\S+)\)", line).groups()
    yes = tree_sql(lines, features)
    lines.pop(0)  # the matching Else
    return f"CASE WHEN {features}[{number}] <= double('{limit}') THEN {yes} ELSE {tree_sql(lines, features)} END"


def train(proposals: DataFrame, min_precision: float = MIN_PRECISION) -> str | None:
    """Learn from all labelled proposals; returns the SQL test of a proposal ``s``.

    Equal proposals are one weighted row. A hash deals these into two halves:
    the trees learn from one, and the other calibrates the threshold, the
    lowest score from which on at least ``min_precision`` are secrets. A label
    that is in only one half serves for both. Weights keep the labels' shares
    as they are in all proposals. None if the labels do not differ or no
    threshold is good enough.
    """
    seen = proposals.where("label IS NOT NULL").groupBy("features", "label").count()
    seen = keep(seen.withColumn("half", F.pmod(F.xxhash64("features"), F.lit(2)).cast("int")), "pii_vectors")
    counts = {(label, half): n for label, half, n in seen.groupBy("label", "half").agg(F.sum("count")).collect()}  # at most four rows
    if len({label for label, _ in counts}) < 2:
        return None

    def part(half: int) -> DataFrame:
        rows = []
        for label in (0, 1):
            own, scale = seen.where(F.col("label") == label), 1.0
            if (label, 0) in counts and (label, 1) in counts:
                own = own.where(F.col("half") == half)
                scale = (counts[label, 0] + counts[label, 1]) / counts[label, half]
            rows.append(own.select("label", array_to_vector("features").alias("vector"), (F.col("count") * scale).alias("weight")))
        return rows[0].union(rows[1])

    learn, check = part(1), part(0)
    booster = GBTClassifier(featuresCol="vector", labelCol="label", weightCol="weight", maxIter=8, maxDepth=3, seed=7)
    model = booster.setCheckpointInterval(-1).fit(learn)
    score = F.round(vector_to_array("probability")[1], 2)
    counts = model.transform(check).groupBy(score.alias("score")).agg(F.sum("weight"), F.sum(F.expr("label * weight")))
    threshold, total, secrets = None, 0, 0
    for at, n, good in sorted(map(tuple, counts.collect()), reverse=True):  # at most 101 rows
        total, secrets = total + n, secrets + good
        if secrets >= min_precision * total:
            threshold = at
    if threshold is None:
        return None
    trees = []
    for tree, weight in zip(model.trees, model.treeWeights):
        trees.append(f"{weight!r}D * ({tree_sql(tree.toDebugString.strip().splitlines()[1:], 's.features')})")
    return f"round(1 / (1 + exp(-2 * ({' + '.join(trees)}))), 2) >= {threshold!r}D"


def find_personal_data(df: DataFrame, text: str = "text") -> DataFrame:
    """Add ``spans``: all personal data in each whole text, by start.

    A span is (start, rank, end, kind) with code-point places, the end
    exclusive. Base kinds come in the order of :data:`KINDS`; spans that the
    trees add, and all secrets by their format, are of kind ``secret`` and
    never overlap a base span. Of two that overlap a secret by its format
    stays, or else the longer. A null text counts as empty and has no
    spans. Every row is read by itself; other columns stay, but one named
    ``spans`` is replaced.
    """
    table = keep(propose(df.drop("spans"), text), "pii_proposals")
    test = train(table.select(F.explode("_more").alias("s")).select("s.*"))
    chosen = "s.label = 1" if test is None else f"s.label = 1 OR (s.label = 0 AND {test})"
    table = table.withColumn("_more", F.expr(f"filter(_more, s -> {chosen})"))
    added = """transform(
        filter(_more, s -> NOT exists(_more, o -> o.start < s.end AND s.start < o.end
            AND struct(o.label, o.end - o.start, -o.start) > struct(s.label, s.end - s.start, -s.start))),
        s -> struct(s.start, 4 AS rank, s.end, 'secret' AS kind))"""
    spans = F.expr(f"array_sort(concat(_base, array_distinct({added})))")
    return table.withColumn("spans", spans).drop("_base", "_more")


def redact(df: DataFrame, text: str = "text", spans: str = "spans") -> DataFrame:
    """Put the kind of each span, as in ``[EMAIL]``, in its place; overlapping spans share the first one's."""
    cut = f"""CASE WHEN size({spans}) = 0 THEN {text} ELSE aggregate({spans},
        struct(0 AS at, cast(array() AS array<string>) AS parts),
        (a, s) -> CASE WHEN s.start < a.at THEN struct(greatest(a.at, s.end) AS at, a.parts AS parts) ELSE struct(s.end AS at, array_append(a.parts,
            concat(substr({text}, a.at + 1, s.start - a.at), '[', upper(s.kind), ']')) AS parts) END,
        a -> concat(array_join(a.parts, ''), substr({text}, a.at + 1))) END"""
    return df.withColumn(text, F.expr(cut))
