"""Classes of near-duplicate documents, by HyperMinHash sketches and exact confirmation.

A document is the set of its shingles, runs of two words unless another length is asked for; two
documents are linked if their sets have a Jaccard similarity of 0.8 or more, and a class is all that
links reach. Each set is sketched by registers that hold the smallest value of a hash function in 16
bits, as its count of leading zeros and ten bits behind them. Groups of six registers are bands; linked
sets share a band but for one pair in two million.

Equal sets count once. The sets of a band form a star around the smallest id, and are compared in small
units. That joins nearly all copies. Where a band still holds several classes, its sets are compared
with each other in pairs of blocks. In a unit, sketches rule out most pairs, whole sets confirm the rest,
and only links that join two classes are returned, so no step makes a row for every pair of a group.
"""

from __future__ import annotations

from collections.abc import Iterator
from functools import partial
from itertools import groupby

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.common import RunTables, map_texts, read_table, shared_by_tasks, whole_text

#: Words of a shingle, unless another number is asked for.
SHINGLE_WORDS = 2
BANDS, ROWS = 48, 6
REGISTERS = BANDS * ROWS
MANTISSA_BITS = 10
#: Similarity of linked sets, in percent.
LINKED = 80
#: Sketches estimate a similarity of 0.8 with a standard error of 0.024; five of them are allowed.
ESTIMATED = 0.8 - 5 * (0.8 * 0.2 / REGISTERS) ** 0.5
UNIT_DOCS = 400
_LOWER = bytes(b + 32 if 65 <= b <= 90 else b for b in range(256))
_ODD = (np.uint64(0x9E3779B97F4A7C15), np.uint64(0xC2B2AE3D27D4EB4F))
_RANDOM = np.random.default_rng(8).integers(0, 2**32, (2, REGISTERS), dtype=np.uint64).astype(np.uint32)
_FLIP, _FACTOR = _RANDOM[0], _RANDOM[1] | np.uint32(1)


def shingle_set(text: str, length: int = SHINGLE_WORDS) -> np.ndarray:
    """Sorted 64-bit hashes of the distinct shingles of ``length`` words; a shorter text is one shingle."""
    words = text.encode().translate(_LOWER).split()
    hashes = np.fromiter(map(xxhash.xxh3_64_intdigest, words), np.uint64, len(words))
    shingles = hashes[: max(1, len(words) - length + 1)]
    for i in range(1, min(length, len(words))):
        shingles = (shingles * _ODD[0] + hashes[i : i + len(shingles)]) * _ODD[1]
        shingles ^= shingles >> np.uint64(32)
    return np.unique(shingles)


def sketch(shingles: np.ndarray) -> np.ndarray:
    """The registers of a set: leading zeros and the bits behind the first one of each smallest hash."""
    values, least = (shingles >> np.uint64(16)).astype(np.uint32), np.full(REGISTERS, 2**32 - 1, np.uint32)
    for at in range(0, len(values), 2048):
        least = np.minimum(least, ((values[at : at + 2048, None] ^ _FLIP) * _FACTOR).min(axis=0))
    _, exponent = np.frexp(least.astype(np.float64))  # the place of the highest bit, from 1; 0 for a zero
    behind = (least.astype(np.uint64) << (33 - exponent).astype(np.uint64)) & np.uint64(2**32 - 1)
    return ((32 - exponent) << MANTISSA_BITS | (behind >> np.uint64(32 - MANTISSA_BITS)).astype(np.int64)).astype(np.uint16)


def accidental(sizes: np.ndarray, size: int) -> np.ndarray:
    """Chance that a register of unrelated sets of these sizes agrees: same zeros, then the same bits."""
    zeros = np.arange(32)
    chance = lambda n: (1 - 0.5 ** (zeros + 1)) ** n - (1 - 0.5**zeros) ** n
    return (chance(sizes[:, None]) * chance(size)).sum(axis=1) / 2**MANTISSA_BITS


def _describe(texts: list[str], shingle_words: int) -> dict[str, list]:
    shared_by_tasks("near duplicates", dict)  # frees what an earlier job has left
    found = {"n_shingles": [], "digest": [], "sketch": []}
    for text in texts:
        shingles = shingle_set(text, shingle_words)
        found["n_shingles"].append(len(shingles))
        found["digest"].append(xxhash.xxh3_128_digest(shingles.tobytes()))
        found["sketch"].append(sketch(shingles).tobytes() if len(shingles) else None)
    return found


def _bands(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    numbers = np.arange(BANDS, dtype=np.uint64)
    for batch in rows:
        for at in range(0, len(batch), 2000):
            ids, sketches = batch.slice(at, 2000).columns[:2]
            registers = np.frombuffer(b"".join(sketches.to_pylist()), np.uint16).reshape(len(ids), BANDS, ROWS)
            keys = np.broadcast_to(numbers, registers.shape[:2]).copy()
            for i in range(ROWS):
                keys = (keys ^ registers[:, :, i]) * _ODD[0]
                keys ^= keys >> np.uint64(29)
            nodes = np.repeat(ids.to_numpy(), BANDS)
            yield pa.RecordBatch.from_arrays([pa.array(keys.ravel().view(np.int64)), pa.array(nodes)], ["band", "node"])


class _Classes:
    """Union-find over the classes that meet in a unit."""

    def __init__(self):
        self.parent: dict[int, int] = {}

    def find(self, a: int) -> int:
        while (b := self.parent.get(a, a)) != a:
            a = b
        return a


def _linked(rows: list[tuple], shingle_words: int) -> Iterator[tuple[int, int]]:
    """Links between different classes in one unit: rows (unit, node, class, digest, text)."""
    members = []
    for _, node, label, digest, text in rows:
        shingles = shingle_set(text, shingle_words)
        if xxhash.xxh3_128_digest(shingles.tobytes()) == digest:  # else another text under the same id
            members.append((len(shingles), node, label, shingles))
    members.sort(key=lambda m: m[:2])
    sizes = np.array([m[0] for m in members])
    sketches = np.array([sketch(m[3]) for m in members])
    classes = _Classes()
    for i, (size, node, label, shingles) in enumerate(members):
        end = int(np.searchsorted(sizes, size * 100 // LINKED, side="right"))  # larger sets can't be linked
        if end <= i + 1:
            continue
        chance = accidental(sizes[i + 1 : end], size)
        estimate = ((sketches[i + 1 : end] == sketches[i]).mean(axis=1) - chance) / (1 - chance)
        for j in np.flatnonzero(estimate >= ESTIMATED) + i + 1:
            other_size, other, other_label, other_shingles = members[j]
            a, b = classes.find(label), classes.find(other_label)
            if a == b:
                continue
            both = np.concatenate([shingles, other_shingles])
            both.sort(kind="stable")
            shared = int((both[1:] == both[:-1]).sum())
            if 100 * shared >= LINKED * (size + other_size - shared):
                classes.parent[max(a, b)] = min(a, b)
                yield node, other


def _unit_links(rows: Iterator[pa.RecordBatch], shingle_words: int) -> Iterator[pa.RecordBatch]:
    cells = (row for batch in rows for row in zip(*(c.to_pylist() for c in batch.columns), strict=True))
    for _, unit in groupby(cells, key=lambda row: row[0]):
        if links := list(_linked(list(unit), shingle_words)):
            a, b = zip(*links, strict=True)
            yield pa.RecordBatch.from_arrays([pa.array(a, pa.int64()), pa.array(b, pa.int64())], ["a", "b"])


def components(edges: DataFrame, keep) -> DataFrame:
    """Per node of ``edges`` (a, b): node and class, the smallest node that it reaches.

    Every node is joined to the smallest of its neighbours, first those above it, then those below it,
    until each class is a star. ``keep`` writes a table and reads it back.
    """
    edges = keep(edges.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).where("a != b").distinct())
    before, sums = None, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
    while sums != before:
        both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
        least = both.groupBy("a").agg(F.least(F.min("b"), F.first("a")).alias("least"))
        large = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        large = large.unionByName(least.where("least < a").select("a", F.col("least").alias("b"))).where("a != b").distinct()
        below = large.groupBy("a").agg(F.min("b").alias("least"))
        small = large.join(below, "a").select(F.col("b").alias("a"), F.col("least").alias("b"))
        edges = keep(small.unionByName(below.select("a", F.col("least").alias("b"))).where("a != b").distinct())
        before, sums = sums, edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b") % 1_000_000_007)).first()
    roots = edges.select(F.col("b").alias("node"), F.col("b").alias("class")).distinct()
    return edges.select(F.col("a").alias("node"), F.col("b").alias("class")).unionByName(roots)


def near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """Class of each document by its text, compared by shingles of ``shingle_words`` words.

    Returns one row per input row: doc_id; n_shingles, the size of its set; component_id, the smallest
    doc_id in its class; and kept, whether it is that document. Texts are split at ASCII white space and
    A-Z are lower-cased. A null or empty text has no shingles and is linked with nothing, so it is kept.
    Rows that repeat an id are documents of their own. A row without an id is kept unless its text is
    that of a row with one.
    """
    tables = RunTables(docs.sparkSession, "near_duplicates")
    texts = docs.select(F.col("doc_id").cast("bigint").alias("doc_id"), "text")
    describe = partial(_describe, shingle_words=shingle_words)
    described = tables.keep(map_texts(texts, ["doc_id"], "n_shingles bigint, digest binary, sketch binary", describe))
    filled = described.where(F.col("doc_id").isNotNull() & (F.col("n_shingles") > 0))
    sets = tables.keep(filled.groupBy("digest").agg(F.min("doc_id").alias("node"), F.first("sketch").alias("sketch")))

    bands = sets.select("node", "sketch").mapInArrow(_bands, "band bigint, node bigint")
    stars = bands.groupBy("band").agg(F.min("node").alias("centre"), F.count("*").alias("size")).where("size > 1")
    stars = tables.keep(bands.join(stars, "band").select("band", "node", "centre", "size"))

    names = sets.select("node", "digest")
    spokes = stars.where("node != centre").select("centre", "node").distinct()
    counts = spokes.groupBy("centre").agg(F.ceil(F.count("*") / UNIT_DOCS).alias("parts"))
    part = F.pmod(F.xxhash64("node"), F.col("parts"))
    units = spokes.join(counts, "centre").select(F.xxhash64("centre", part).alias("unit"), "node")
    hubs = counts.select(F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("parts") - 1)).alias("part"), "centre")
    units = units.unionByName(hubs.select(F.xxhash64("centre", "part").alias("unit"), F.col("centre").alias("node")))
    links = tables.keep(_link(texts, units.withColumn("class", F.col("node")), names, shingle_words))
    classes = components(links, tables.keep)

    # Bands of three sets or more that hold several classes may have links away from their centre.
    known = stars.where("size > 2").join(classes, "node", "left").withColumn("class", F.coalesce("class", "node"))
    several = known.groupBy("band").agg(F.min("class").alias("low"), F.max("class").alias("high")).where("low < high")
    open_bands = tables.keep(known.join(several.select("band"), "band", "left_semi"))
    zones = components(open_bands.select(F.col("node").alias("a"), F.col("centre").alias("b")), tables.keep)
    zones = zones.select("node", F.col("class").alias("zone"))
    members = open_bands.select("node", "class").distinct().join(zones, "node")
    blocks = members.groupBy("zone").agg(F.ceil(F.count("*") / (UNIT_DOCS / 2)).alias("blocks"))
    own = F.pmod(F.xxhash64("node"), F.col("blocks"))
    other = F.explode(F.sequence(F.lit(0).cast("bigint"), F.col("blocks") - 1))
    paired = members.join(blocks, "zone").select("node", "class", "zone", own.alias("own"), other.alias("other"))
    unit = F.xxhash64("zone", F.least("own", "other"), F.greatest("own", "other"))
    more = tables.keep(_link(texts, paired.select("node", "class", unit.alias("unit")), names, shingle_words))
    classes = components(links.unionByName(more), tables.keep)

    ids = sets.select("digest", "node").join(classes, "node", "left")
    ids = ids.select("digest", F.coalesce("class", "node").alias("component"))
    found = described.select("doc_id", "n_shingles", "digest").join(ids, "digest", "left")
    component = F.when(F.col("n_shingles") > 0, F.coalesce("component", "doc_id")).otherwise(F.col("doc_id"))
    return found.select("doc_id", "n_shingles", component.alias("component_id")).withColumn(
        "kept", F.col("doc_id").eqNullSafe(F.col("component_id"))
    )


def _link(texts: DataFrame, units: DataFrame, names: DataFrame, shingle_words: int) -> DataFrame:
    """Links (a, b) between the classes of each unit, from rows (unit, node, class)."""
    rows = units.join(names, "node").join(texts, F.col("node") == F.col("doc_id"))
    rows = rows.select("unit", "node", "class", "digest", whole_text(F.col("text")).alias("text"))
    links = partial(_unit_links, shingle_words=shingle_words)
    return rows.repartition("unit").sortWithinPartitions("unit").mapInArrow(links, "a bigint, b bigint")


def run_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Finds the near-duplicate class of every document."""
    return near_duplicates(read_table(spark, folder, "documents"))


def without_near_duplicates(docs: DataFrame, shingle_words: int = SHINGLE_WORDS) -> DataFrame:
    """The documents, all columns, with one of each class kept: the one with the smallest doc_id.

    Rows that share an id stay or go together, copies of a row among them but once. Rows without an id
    stay.
    """
    tables = RunTables(docs.sparkSession, "near_duplicates")
    kept = near_duplicates(docs, shingle_words).where("kept").select(F.col("doc_id").alias("_kept")).distinct()
    named = docs.join(tables.keep(kept), F.col("doc_id") == F.col("_kept")).drop("_kept")
    return named.dropDuplicates(["doc_id", "text"]).unionByName(docs.where(F.col("doc_id").isNull()))
