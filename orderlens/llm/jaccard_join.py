"""Groups of documents whose word shingles overlap, with an exact Jaccard limit.

1. Two sets above the limit share some of their smallest shingles. Those that
   occur more than once go to a compact file, in which each set is looked up;
   only sets with enough of them go on, so most texts send nothing further.
2. Each remaining set is cut into buckets by hash. Two sets above
   the limit differ in so few shingles that a known number of filled buckets
   is equal; the content of each is a signature that both share.
3. Documents with fewer shared signatures than that number have no partner.
   The others form families by their rarest ones, directly or through others. Families are cut into
   tiles: pairs of blocks of similar set size.
4. In a tile, hashed bitmaps bound each pair's overlap from above; what
   remains is decided by intersecting the sorted sets. Pairs that are already
   connected are skipped, so a tile returns fewer links than documents.
"""

from __future__ import annotations

import numpy as np
import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from .graph import components
from .repeated_text import RepeatedKeys, repeated_keys
from .tasks import add_columns, keep
from .text import LOWER, NON_SPACE, chunks, hash_runs, hash_words, mix, split_words

#: Documents in a block of a tile.
BLOCK = 512
#: Spare buckets, as a percentage of the shingles in which two sets can differ.
SPARE = 30


class Limit:
    """A Jaccard limit as a whole percentage, with its size bands and signatures."""

    def __init__(self, percent: int):
        self.percent = percent
        self.bands = [1]
        while self.bands[-1] < 1 << 40 and percent < 100:
            self.bands.append(self.bands[-1] * 100 // percent + 1)

    def band(self, n: int) -> int:
        """Sets above the limit lie in the same band or in neighbouring ones."""
        return int(np.searchsorted(self.bands, n, side="right")) - 1 if self.percent < 100 else n

    def spare_first(self, n: int) -> int:
        """Shingles that :meth:`first` adds to the fewest that have one in common with a partner."""
        return 1 + n * (100 - self.percent) // 200

    def first(self, values: np.ndarray) -> np.ndarray:
        """Keys of a set's smallest shingles."""
        return mix(values[: len(values) * (100 - self.percent) // 100 + self.spare_first(len(values))])

    def least_first(self, n: int) -> int:
        """How many of those keys a set of n shingles shares with any partner, however small that is."""
        return self.spare_first(-(-n * self.percent // 100))

    def signatures(self, values: np.ndarray) -> tuple[np.ndarray, list[int]]:
        """Hashes of a set's buckets, for its own band and the next, and how many a partner shares.

        With D the most shingles in which two sets of a band can differ, D +
        1 + spare buckets leave 1 + spare equal ones. Empty buckets are equal
        in unrelated sets and are not given, so a partner shares at least 1 +
        spare less the empty ones. A set with more empty buckets than that,
        as a small one can have, also gives its smallest shingles: two such
        sets above the limit have one of these in common. The lowest bit of a
        signature tells even from odd bands; the second result has the least
        number of shared signatures for each of the two.
        """
        band, found, least = self.band(len(values)), [], [1, 1]
        for scheme in (band, band + 1):
            largest = self.bands[scheme + 1] - 1 if self.percent < 100 else scheme
            differ = 2 * largest * (100 - self.percent) // (100 + self.percent)
            spare = differ and -(-differ * SPARE // 100) + 3
            n = differ + 1 + spare
            bucket = ((values >> np.uint64(24)) % np.uint64(n)).astype(np.int64)
            content = np.zeros(n, np.uint64)
            np.add.at(content, bucket, mix(values))
            filled = np.bincount(bucket, minlength=n) > 0
            own = mix(content + mix(np.arange(n, dtype=np.uint64) + np.uint64(scheme << 32)))[filled]
            if n - len(own) <= spare:
                least[scheme & 1] = 1 + spare - (n - len(own))
            else:
                prefix = values[: len(values) * (100 - self.percent) // 100 + 1]
                own = np.concatenate([own, mix(prefix + np.uint64(2 * scheme + 1))])
            found.append(own & ~np.uint64(1) | np.uint64(scheme & 1))
        return np.concatenate(found), least


def shingle_sets(column: pa.Array, size: int):
    """The sorted distinct shingle hashes of each text; a short text is one shingle."""
    for _, data, offsets in chunks(column):
        yield from chunk_sets(data, offsets, size)


def chunk_sets(data: np.ndarray, offsets: np.ndarray, size: int):
    """As :func:`shingle_sets`, for the bytes of some texts."""
    words = split_words(LOWER[data], offsets, NON_SPACE)
    values = hash_words(words)
    runs = hash_runs(values, size)
    for a, b in zip(words.first[:-1].tolist(), words.first[1:].tolist()):
        if b - a >= size:
            yield np.unique(runs[a : b - size + 1])
        else:
            yield hash_runs(values[a:b], b - a) if b > a else np.zeros(0, np.uint64)


def new_sets(data: np.ndarray, offsets: np.ndarray, size: int, seen: set[int]) -> dict[int, np.ndarray]:
    """The filled sets of some texts by digest, without those in ``seen``, to which they are added."""
    found = {digest(values): values for values in chunk_sets(data, offsets, size) if len(values)}
    found = {node: values for node, values in found.items() if node not in seen}
    seen.update(found)
    return found


def digest(values: np.ndarray) -> int:
    """One number for a whole set."""
    total = np.add.reduce(mix(values + np.uint64(1)), dtype=np.uint64, keepdims=True)
    return int(mix(total + np.uint64(len(values))).view(np.int64)[0])


def tile_links(nodes: np.ndarray, sets: list[np.ndarray], sides: np.ndarray, percent: int) -> list[tuple[int, int]]:
    """Links that connect all pairs of a tile above the limit; ``sides`` says which pairs belong to it."""
    sizes = np.fromiter(map(len, sets), np.int64, len(sets))
    width = max(64, 1 << int(8 * sizes.max() - 1).bit_length())
    width = min(width, 1 << 16)
    bits = np.zeros((len(sets), width // 8), np.uint8)
    for row, values in enumerate(sets):
        places = np.zeros(width, bool)
        places[(values % np.uint64(width)).astype(np.int64)] = True
        bits[row] = np.packbits(places)
    bits = bits.view(np.uint64)
    group, links = np.arange(len(sets)), []
    for i in range(len(sets) - 1):
        rest = np.arange(i + 1, len(sets))
        both = sizes[i] + sizes[rest]
        least = -(-both * percent // (100 + percent))  # the smallest overlap above the limit
        rest, least = (
            x[(group[rest] != group[i]) & (sides[i] | sides[rest] == 3) & (least <= np.minimum(sizes[i], sizes[rest]))]
            for x in (rest, least)
        )
        if not len(rest):
            continue
        here, there = bits[i], bits[rest]
        bound = np.minimum(
            sizes[i] - np.bitwise_count(here & ~there).sum(1, dtype=np.int64),
            sizes[rest] - np.bitwise_count(there & ~here).sum(1, dtype=np.int64),
        )
        for j, needed in zip(rest[bound >= least].tolist(), least[bound >= least].tolist()):
            if group[j] != group[i] and len(np.intersect1d(sets[i], sets[j], assume_unique=True)) >= needed:
                links.append((int(nodes[i]), int(nodes[j])))
                group[group == group[j]] = group[i]
    return links


def _sets(texts: DataFrame, size: int, limit: Limit) -> DataFrame:
    """The documents with ``n_shingles``, its size ``band`` and ``node``, the set's digest.

    Texts with equal sets are one node.
    """
    at = texts.columns.index("text")

    def start():
        def compute(batch: pa.RecordBatch):
            sets = [(len(v), limit.band(len(v)), digest(v) if len(v) else None) for v in shingle_sets(batch.column(at), size)]
            return [pa.array(values, pa.int64()) for values in zip(*sets)]

        return compute

    return add_columns(texts, "n_shingles long, band long, node long", start, drop=["text"])


def _candidates(texts: DataFrame, size: int, limit: Limit) -> DataFrame:
    """The sets that share enough of their smallest shingles with others.

    Columns ``node``, ``copy``, ``band`` and ``shingles``. A task gives a node
    once, however many copies it reads; ``copy`` tells those of several tasks apart.
    """
    n_shards = int(texts.sparkSession.conf.get("spark.sql.shuffle.partitions"))

    def start():
        seen: set[int] = set()

        def keys(data: np.ndarray, offsets: np.ndarray) -> np.ndarray:
            return np.concatenate([np.zeros(0, np.uint64), *map(limit.first, new_sets(data, offsets, size, seen).values())])

        return keys

    folder = repeated_keys(texts.select("text"), start, n_shards)

    def choose(batches):
        repeated, seen, copy = RepeatedKeys(folder, n_shards), set(), TaskContext.get().partitionId()
        for batch in batches:
            for _, data, offsets in chunks(batch.column(0)):
                sets = new_sets(data, offsets, size, seen)
                keys = [limit.first(values) for values in sets.values()]
                shared = np.cumsum(np.append(0, repeated(np.concatenate([np.zeros(0, np.uint64), *keys]))))
                ends = np.cumsum([0, *map(len, keys)])
                rows = [
                    (node, copy, limit.band(len(values)), values.tobytes())
                    for (node, values), n in zip(sets.items(), np.diff(shared[ends]).tolist())
                    if n >= limit.least_first(len(values))
                ]
                if rows:
                    yield pa.RecordBatch.from_pydict(dict(zip(("node", "copy", "band", "shingles"), map(list, zip(*rows)))))

    return texts.select("text").mapInArrow(choose, "node long, copy long, band long, shingles binary")


def _signed(candidates: DataFrame, limit: Limit) -> DataFrame:
    """A row per node and signature, with the number ``least`` of them that a partner shares."""

    def sign(batches):
        for batch in batches:
            for node, values in zip(*(column.to_pylist() for column in batch.columns)):
                signatures, least = limit.signatures(np.frombuffer(values, np.uint64))
                n = len(signatures)
                least = np.array(least)[(signatures & np.uint64(1)).astype(np.int64)]
                columns = [np.full(n, node), signatures.view(np.int64), least.astype(np.int32)]
                yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["node", "signature", "least"])

    return candidates.select("node", "shingles").mapInArrow(sign, "node long, signature long, least int")


def _families(signed: DataFrame) -> DataFrame:
    """Nodes that can have a partner, with the ``root`` of their family.

    Of n shared signatures, of which a partner has at least ``least``, one of
    the n - least + 1 rarest is common to both. Only these hold a family
    together: by its common passages alone, much of a large corpus would be one.
    """
    group = Window.partitionBy("signature")
    for name in ("shared_signatures", "enough_shared"):
        both = signed.withColumn("low", F.min("node").over(group)).withColumn("high", F.max("node").over(group))
        shared = keep(both.where("low < high").select("node", "signature", "least"), name)
        enough = shared.groupBy("node", F.expr("signature & 1").alias("odd")).agg(F.count("*").alias("n"), F.max("least").alias("least"))
        enough = enough.where("n >= least").select("node", "odd")
        signed = shared.withColumn("odd", F.expr("signature & 1")).join(enough, ["node", "odd"], "left_semi").drop("odd")
    own = Window.partitionBy("node", "odd")
    ranked = signed.select("*", F.expr("signature & 1").alias("odd"), F.count("*").over(group).alias("common"))
    ranked = ranked.withColumn("place", F.dense_rank().over(own.orderBy("common", "signature")))
    rare = ranked.withColumn("n", F.max("place").over(own)).where("place <= n - least + 1")
    hub = F.min("node").over(group)
    return components(rare.select(F.col("node").alias("a"), hub.alias("b")).where("a <> b"))


def _tiles(families: DataFrame) -> DataFrame:
    """The tiles of each node: columns ``node``, ``tile`` and ``side``.

    A family of up to BLOCK nodes is one tile. In a larger one, blocks are
    size bands cut by hash, and only blocks of the same or neighbouring
    bands meet.
    """
    total = families.groupBy("root").agg(F.count("*").alias("total")).where("total > 1")
    rows = families.join(total, "root").withColumn("band", F.when(F.col("total") > BLOCK, F.col("band")).otherwise(0))
    blocks = rows.groupBy("root", "band").agg(F.ceil(F.count("*") / BLOCK).alias("cuts"))
    rows = rows.join(blocks, ["root", "band"]).withColumn("cut", F.pmod(F.xxhash64("node"), "cuts"))
    other = blocks.select("root", F.col("band").alias("band2"), F.explode(F.sequence(F.lit(0), F.col("cuts") - 1)).alias("cut2"))
    rows = rows.join(other, "root").where("abs(band - band2) <= 1")
    own, partner = F.struct("band", "cut"), F.struct(F.col("band2").alias("band"), F.col("cut2").alias("cut"))
    side = F.when(own == partner, 3).when(own < partner, 1).otherwise(2)
    return rows.select("node", F.xxhash64("root", F.least(own, partner), F.greatest(own, partner)).alias("tile"), side.alias("side"))


def _links(sets: DataFrame, percent: int) -> DataFrame:
    """The links of all tiles, from rows of node, shingles, tiles."""
    sets = sets.select("node", "shingles", F.explode("tiles").alias("t")).select("t.tile", "t.side", "node", "shingles")

    def link(batches):
        tile, rows = None, {}

        def close():
            if len(rows) > 1:
                sets = [np.frombuffer(values, np.uint64) for values, _ in rows.values()]
                sides = np.array([side for _, side in rows.values()])
                yield from tile_links(np.array(list(rows)), sets, sides, percent)

        for batch in batches:
            out = []
            for at, side, node, values in zip(*(c.to_pylist() for c in batch.columns)):
                if at != tile:
                    out += close()
                    tile, rows = at, {}
                rows[node] = (values, side)
            yield pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in out], pa.int64()), "b": pa.array([b for _, b in out], pa.int64())})
        out = list(close())
        yield pa.RecordBatch.from_pydict({"a": pa.array([a for a, _ in out], pa.int64()), "b": pa.array([b for _, b in out], pa.int64())})

    return sets.repartition("tile").sortWithinPartitions("tile").mapInArrow(link, "a long, b long")


def near_duplicates(df: DataFrame, size: int = 5, percent: int = 80) -> DataFrame:
    """Group documents whose sets of ``size``-word shingles have a Jaccard index of ``percent`` or more.

    Returns a row per row of ``df``: ``doc_id``, ``n_shingles`` and
    ``component_id``, the smallest id that links lead to. Words are runs of
    non-space characters with A-Z in lower case. A text with fewer words is
    one shingle; a null or blank text has none and links with nothing, so
    its ``component_id`` is its own id. Equal texts link, whatever their
    length. A null id counts as no id. Other columns are ignored.
    """
    limit = Limit(percent)
    texts = df.select("doc_id", "text")
    docs = keep(_sets(texts, size, limit), "shingle_sets")
    candidates = keep(_candidates(texts, size, limit), "shingles")
    family = _families(_signed(candidates, limit))

    of_node = candidates.groupBy("node").agg(F.min("copy").alias("copy"), F.min("band").alias("band"))
    members = of_node.join(family, "node")
    tiles = _tiles(members.select("node", "root", "band")).groupBy("node").agg(F.collect_list(F.struct("tile", "side")).alias("tiles"))
    chosen = members.select("node", "copy").join(tiles, "node")
    linked = components(_links(candidates.join(chosen, ["node", "copy"]).select("node", "shingles", "tiles"), percent))

    docs = docs.drop("band").join(linked, "node", "left").withColumn("root", F.coalesce("root", "node"))
    least = docs.groupBy("root").agg(F.min("doc_id").alias("least"), F.count("*").alias("n")).where("n > 1")
    return docs.join(least.drop("n"), "root", "left").select(
        "doc_id", "n_shingles", F.coalesce("least", "doc_id").alias("component_id")
    )
