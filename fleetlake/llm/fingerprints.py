"""Document fingerprints that can be subtracted: invertible Bloom lookup tables of paragraph digests.

A text is cut into paragraphs and these into short pieces, and every piece's digest is added to three
cells of a small table. Subtracting the tables of two versions cancels what they share. What is left
is peeled: a cell with one digest gives it away, and taking it out of its other cells frees more. So
the digests that differ come back from the two fingerprints alone. If too much differs for the table's
size, peeling gets stuck and is tried again with larger tables.
"""

from __future__ import annotations

import base64
import hashlib
import re
from collections.abc import Iterator
from typing import NamedTuple

import numpy as np
import pandas as pd
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from fleetlake.llm.common import read_table, whole_text

#: Cells of a fingerprint; they tell apart versions that differ in about 15 pieces.
CELLS = 24
HASHES = 3
PIECE = re.compile(r"[^\n.]{1,64}[\n.]?|[\n.]")
CELL = np.dtype([("count", "<i2"), ("digests", "<u8"), ("checks", "<u2")])
_ODD = np.array([[0x9E3779B97F4A7C15], [0xC2B2AE3D27D4EB4F], [0x165667B19E3779F9], [0x27D4EB2F165667C5]], np.uint64)
_THIRDS = np.arange(HASHES, dtype=np.uint64)[:, None]
#: Cells of a larger table for each digest of two texts that may share nothing.
ROOM = 4


def piece_digests(text: str) -> np.ndarray:
    """The distinct digests of a text's pieces, sorted."""
    return np.unique(np.array([xxhash.xxh3_64_intdigest(p) for p in PIECE.findall(text)], np.uint64))


class Table(NamedTuple):
    """An invertible Bloom lookup table: for each cell, how many digests it holds and their sums."""

    count: np.ndarray
    digests: np.ndarray
    checks: np.ndarray

    @classmethod
    def empty(cls, cells: int) -> Table:
        return cls(np.zeros(cells, np.int64), np.zeros(cells, np.uint64), np.zeros(cells, np.uint64))

    def add(self, digests: np.ndarray, mixed: np.ndarray, signs: np.ndarray) -> None:
        """Adds digests to a cell in each third of the table, or takes them out."""
        third = np.uint64(len(self.count) // HASHES)
        cells = (mixed[:HASHES] % third + _THIRDS * third).astype(np.intp).ravel()
        np.add.at(self.count, cells, np.concatenate([signs] * HASHES))
        np.bitwise_xor.at(self.digests, cells, np.concatenate([digests] * HASHES))
        np.bitwise_xor.at(self.checks, cells, np.concatenate([mixed[HASHES]] * HASHES))

    def __bytes__(self) -> bytes:
        packed = np.empty(len(self.count), CELL)
        packed["count"], packed["digests"], packed["checks"] = self
        return packed.tobytes()


def _mixed(digests: np.ndarray) -> np.ndarray:
    """Numbers that place each digest in the thirds of a table, and in the last row its check."""
    mixed = ((digests ^ (digests >> np.uint64(29))) * _ODD) >> np.uint64(32)
    mixed[HASHES] &= np.uint64(0xFFFF)
    return mixed


def lookup_table(digests: np.ndarray, cells: int = CELLS) -> Table:
    table = Table.empty(cells)
    table.add(digests, _mixed(digests), np.ones(len(digests), np.int64))
    return table


def subtract(a: Table, b: Table) -> Table:
    return Table(a.count - b.count, a.digests ^ b.digests, a.checks ^ b.checks)


def peel(table: Table) -> tuple[np.ndarray, np.ndarray] | None:
    """The digests that only the first of two tables holds and those of the second; None if peeling gets stuck.

    ``table`` is their difference, which is used up.
    """
    found, signs = [], []
    while len(pure := np.flatnonzero(np.abs(table.count) == 1)):
        digests = table.digests[pure]
        mixed = _mixed(digests)
        right = np.flatnonzero(mixed[HASHES] == table.checks[pure])
        if not len(right):
            break
        # A digest can be alone in several of its cells.
        digests, first = np.unique(digests[right], return_index=True)
        right = right[first]
        sign = table.count[pure[right]]
        table.add(digests, mixed[:, right], -sign)
        found.append(digests)
        signs.append(sign)
        if sum(map(len, found)) > HASHES * len(table.count):  # a false match goes round in circles
            return None
    if table.count.any() or table.digests.any():
        return None
    if not found:
        return np.empty(0, np.uint64), np.empty(0, np.uint64)
    # A cell that only seemed to hold one digest gave a false one, which a later cell took back.
    digests, place = np.unique(np.concatenate(found), return_inverse=True)
    sign = np.bincount(place, np.concatenate(signs))
    return digests[sign > 0], digests[sign < 0]


def differing(a: np.ndarray, b: np.ndarray, tables: tuple[Table, Table]) -> int:
    """How many digests only one of the sets ``a`` and ``b`` holds, told by subtracting their tables.

    Where the given tables are too small, larger ones are built until they peel.
    """
    cells = len(tables[0].count)
    while (parts := peel(subtract(*tables))) is None:
        cells = max(2 * cells, (len(a) + len(b)) * ROOM // HASHES * HASHES)
        tables = lookup_table(a, cells), lookup_table(b, cells)
    return sum(map(len, parts))


class Fingerprint:
    """A text's piece digests and their table, written as 'pieces:table in base64'."""

    def __init__(self, text: str):
        self.digests = piece_digests(text)
        self.table = lookup_table(self.digests)

    def __str__(self) -> str:
        return f"{len(self.digests)}:{base64.b64encode(bytes(self.table)).decode()}"

    def likeness(self, other: Fingerprint) -> float:
        """Shared pieces as a share of all; two texts without pieces are alike."""
        apart = differing(self.digests, other.digests, (self.table, other.table))
        both = len(self.digests) + len(other.digests)
        return (both - apart) / (both + apart) if both else 1.0


RESULTS = (
    "doc_id bigint, n_chars bigint, edited_sha256 string, fingerprint string, edited_fingerprint string, "
    "near_edited double, near_next double"
)


def with_next(docs: DataFrame, buckets: int | None = None) -> DataFrame:
    """Rows (bucket, ahead, place, doc_id, text) in which each document stands before the next one.

    Documents are dealt by ranges of doc_id into buckets and sorted there. The first document of a
    range is also put ``ahead``, as a second row at the end of the range before; the very first one
    closes the last range. Null ids come first.
    """
    spark = docs.sparkSession
    buckets = buckets or 4 * int(spark.conf.get("spark.sql.shuffle.partitions"))
    texts = docs.select(
        F.col("doc_id").cast("bigint").alias("doc_id"),
        whole_text(F.col("text")).alias("text"),
        F.coalesce(F.col("doc_id").cast("bigint"), F.lit(-(2**63))).alias("place"),
    )
    cuts = np.unique(np.array(texts.approxQuantile("place", [i / buckets for i in range(1, buckets)], 0.2 / buckets)))

    @F.pandas_udf("int")
    def bucket_of(place: pd.Series) -> pd.Series:
        return pd.Series(np.searchsorted(cuts, place.to_numpy(), side="right").astype(np.int32))

    # One row for each bucket.
    starts = texts.select("place").withColumn("bucket", bucket_of("place")).groupBy("bucket").agg(F.min("place").alias("first"))
    first = sorted((r["first"], r["bucket"]) for r in starts.collect())
    before = {place: first[i - 1][1] for i, (place, _) in enumerate(first)}
    previous = F.create_map(*[F.lit(x) for pair in before.items() for x in pair]) if before else F.create_map().cast("map<bigint,int>")
    own = F.struct(bucket_of("place").alias("bucket"), F.lit(False).alias("ahead"))
    ahead = F.struct(F.element_at(previous, F.col("place")).alias("bucket"), F.lit(True).alias("ahead"))
    starting = F.col("place").isin(list(before)) if before else F.lit(False)
    rows = texts.withColumn("own", own).select(
        F.explode(F.when(starting, F.array("own", ahead)).otherwise(F.array("own"))).alias("at"), "place", "doc_id", "text"
    )
    return (
        rows.select("at.bucket", "at.ahead", "place", "doc_id", "text")
        .repartition("bucket")
        .sortWithinPartitions("bucket", "ahead", "place", "text")
    )


def fingerprints(docs: DataFrame) -> DataFrame:
    """Fingerprints of every text and of an edited copy, and how alike they are.

    The edited copy of a text has its last quarter (rounded down, in code points) replaced by the first
    as many code points of the next document by doc_id; the last document is followed by the first.
    Returns doc_id, n_chars, edited_sha256, fingerprint, edited_fingerprint, near_edited and near_next,
    the likeness to the edited copy and to the next document. A null text counts as empty. Rows with
    the same id follow each other in the order of their texts.
    """

    def compare(rows: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        kinds = [pa.int64(), pa.int64(), pa.string(), pa.string(), pa.string(), pa.float64(), pa.float64()]
        names = ["doc_id", "n_chars", "edited_sha256", "fingerprint", "edited_fingerprint", "near_edited", "near_next"]
        last = None
        for batch in rows:
            out = []
            for bucket, ahead, _, doc_id, text in zip(*(c.to_pylist() for c in batch.columns), strict=True):
                # Behind the first row put ahead, its copies have no document of the bucket before them.
                if last and last[0] == bucket:
                    out.append(_compared(*last[1:], text, own := Fingerprint(text)))
                elif not ahead:
                    own = Fingerprint(text)
                last = None if ahead else (bucket, doc_id, text, own)
            yield pa.RecordBatch.from_arrays(
                [pa.array(c, k) for c, k in zip(zip(*out), kinds, strict=True)] if out else [pa.array([], k) for k in kinds], names
            )

    return with_next(docs).mapInArrow(compare, RESULTS)


def _compared(doc_id: int, text: str, own: Fingerprint, following: str, next_print: Fingerprint) -> tuple:
    kept = len(text) - len(text) // 4
    edited = text[:kept] + following[: len(text) - kept]
    edited_print = Fingerprint(edited)
    digest = hashlib.sha256(edited.encode()).hexdigest()
    near = own.likeness(edited_print), own.likeness(next_print)
    return doc_id, len(text), digest, str(own), str(edited_print), *near


def run_fingerprints(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprints every document and compares it with an edited copy and with its neighbour."""
    return fingerprints(read_table(spark, folder, "documents"))
