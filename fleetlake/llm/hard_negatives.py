"""Hard negatives: rows of another label that score almost as high as an anchor's best positives.

Every anchor is scored against every row by the Method of Four Russians. Components are whole
numbers. A row is stored as bit planes: byte g of plane p holds bit p of its components 8g to 8g+7.
For each group of eight dimensions an anchor has a table of all 256 subset sums of its components, so
a byte looks up the sum of eight products by one bit, and planes are added up with shifts. Scores are exact.

Anchors are taken in blocks of bounded size, and each block is sent to the tasks that hold the rows, so
rows are never shuffled for the search. A task keeps the best few rows for each anchor and nothing else.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.common import RunTables

SCALE = 256
#: Components at or beyond this number could overflow a score of 64 bits.
LIMIT = 2**27
#: Anchors that the driver holds and sends out at a time, and those a task scores at a time.
ANCHOR_BLOCK = 4096
ANCHOR_TILE = 512
ROW_TILE = 2048
RESULT = (
    "anchor_id bigint, positive_id bigint, rank int, negative_id bigint, positive_score bigint, negative_score bigint"
)
FOUND = "anchor int, question int, vec_id bigint, score bigint"


@dataclass(frozen=True)
class Layout:
    """How rows are packed: ``planes`` bits for each component, ``groups`` of eight dimensions."""

    planes: int
    groups: int

    def pack(self, numbers: np.ndarray) -> np.ndarray:
        """Bytes (row, plane, group) of rows of whole numbers; the last plane holds the signs."""
        bits = (numbers[:, None, :] >> np.arange(self.planes)[None, :, None]) & 1
        return np.packbits(bits.astype(np.uint8), axis=2, bitorder="little")

    def read(self, codes: pa.Array) -> np.ndarray:
        data = np.frombuffer(b"".join(codes.to_pylist()), np.uint8)
        return data.reshape(-1, self.planes, self.groups)

    def unpack(self, packed: np.ndarray) -> np.ndarray:
        bits = np.unpackbits(packed, axis=2, bitorder="little").astype(np.int64)
        weights = 2 ** np.arange(self.planes, dtype=np.int64)
        weights[-1] *= -1
        return np.einsum("rpd,p->rd", bits, weights)


class SubsetSums:
    """Sums of all subsets of each group of eight components, for a tile of anchors."""

    def __init__(self, anchors: np.ndarray, layout: Layout):
        largest = 8 * layout.groups * 4 ** (layout.planes - 1)
        self.layout, self.kind = layout, np.int32 if largest < 2**31 else np.int64
        self.tables = np.zeros((layout.groups, 256, len(anchors)), self.kind)
        for group, table in enumerate(self.tables):
            for bit in range(8):
                table[1 << bit : 2 << bit] = table[: 1 << bit] + anchors[:, 8 * group + bit].astype(self.kind)

    def scores(self, rows: np.ndarray) -> np.ndarray:
        """Inner products (row, anchor)."""
        total = np.zeros((len(rows), self.tables.shape[2]), self.kind)
        for plane in reversed(range(self.layout.planes)):
            total <<= 1
            for group, table in enumerate(self.tables):
                total += table[rows[:, plane, group]]
            if plane == self.layout.planes - 1:
                np.negative(total, out=total)
        return total


class BestRows:
    """The best ``count`` rows for each question about an anchor: score from ``low`` to ``high``.

    ``low`` and ``high`` have a row for each question and a column for each anchor.
    """

    def __init__(self, low: np.ndarray, high: np.ndarray, count: int):
        self.low, self.high, self.count = low.copy(), high, count
        self.best = np.zeros((3, 0), np.int64)  # question and anchor, score, vec_id

    def add(self, scores: np.ndarray, ids: np.ndarray, allowed: np.ndarray) -> None:
        anchors, found = scores.shape[1], [self.best]
        for question, (low, high) in enumerate(zip(self.low, self.high, strict=True)):
            row, anchor = np.nonzero(allowed & (scores >= low) & (scores <= high))
            found.append(np.stack([question * anchors + anchor, scores[row, anchor].astype(np.int64), ids[row]]))
        if sum(f.shape[1] for f in found[1:]) == 0:
            return
        key, score, vec_id = together = np.concatenate(found, axis=1)
        together = together[:, np.lexsort((vec_id, -score, key))]
        starts = np.searchsorted(together[0], together[0])
        place = np.arange(together.shape[1]) - starts
        self.best = together[:, place < self.count]
        # From now on a row must be as good as the last one of a full list.
        key, score, _ = together[:, place == self.count - 1]
        self.low.reshape(-1)[key] = score


@dataclass
class AnchorBlock:
    """Anchors, and what is asked about them; ``same`` asks for rows of the anchor's own label."""

    ids: np.ndarray
    labels: np.ndarray
    numbers: np.ndarray
    low: np.ndarray
    high: np.ndarray
    same: bool


def pack_vectors(embeddings: DataFrame, tables: RunTables) -> tuple[DataFrame, Layout | None]:
    """Rows that take part, as vec_id, label and packed ``codes``, and the layout of the codes."""
    scaled = F.transform("embedding", lambda x: F.floor(x.cast("double") * SCALE))
    usable = lambda x: x.isNotNull() & ~F.isnan(x) & (F.abs(x.cast("double") * SCALE) < LIMIT)
    rows = embeddings.where(
        F.col("vec_id").isNotNull() & F.col("label").isNotNull() & F.coalesce(F.forall("embedding", usable), F.lit(False))
    ).select("vec_id", F.col("label").cast("bigint").alias("label"), scaled.alias("numbers"))
    # Bits of x and of -x-1 are the same but for the sign.
    size = F.array_max(F.transform("numbers", lambda x: F.greatest(x, -x - 1)))
    width, largest = rows.agg(F.max(F.size("numbers")), F.max(size)).first()
    if width is None:
        return rows, None
    layout = Layout(planes=int(largest or 0).bit_length() + 1, groups=-(-max(width, 1) // 8))

    def pack(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            lists = batch.column(2)
            lengths = lists.value_lengths().to_numpy(zero_copy_only=False).astype(np.int64)
            numbers = np.zeros((len(lengths), 8 * layout.groups), np.int64)
            # A shorter vector counts as one that ends in zeros.
            numbers[np.arange(numbers.shape[1]) < lengths[:, None]] = lists.flatten().to_numpy(zero_copy_only=False)
            codes = pa.array([row.tobytes() for row in layout.pack(numbers)], pa.binary())
            yield pa.RecordBatch.from_arrays([batch.column(0), batch.column(1), codes], ["vec_id", "label", "codes"])

    packed = rows.mapInArrow(pack, "vec_id bigint, label bigint, codes binary")
    single = packed.groupBy("vec_id").agg(F.min(F.struct("label", "codes")).alias("row")).select("vec_id", "row.*")
    return tables.keep(single), layout


def best_rows(packed: DataFrame, layout: Layout, block: AnchorBlock, count: int) -> DataFrame:
    """The best ``count`` rows for each anchor and question of the block: ``FOUND`` and their rank."""
    sent = packed.sparkSession.sparkContext.broadcast(block)

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        asked, tiles = sent.value, []
        for start in range(0, len(asked.ids), ANCHOR_TILE):
            part = slice(start, start + ANCHOR_TILE)
            best = BestRows(asked.low[:, part], asked.high[:, part], count)
            tiles.append((start, part, SubsetSums(asked.numbers[part], layout), best))
        for batch in batches:
            ids, labels = (batch.column(i).to_numpy(zero_copy_only=False) for i in (0, 1))
            rows = layout.read(batch.column(2))
            for first in range(0, len(ids), ROW_TILE):
                tile = slice(first, first + ROW_TILE)
                for _, part, sums, best in tiles:
                    alike = labels[tile, None] == asked.labels[part]
                    allowed = alike & (ids[tile, None] != asked.ids[part]) if asked.same else ~alike
                    best.add(sums.scores(rows[tile]), ids[tile], allowed)
        for start, part, _, best in tiles:
            question, anchor = np.divmod(best.best[0], len(asked.ids[part]))
            columns = [(anchor + start).astype(np.int32), question.astype(np.int32), best.best[2], best.best[1]]
            yield pa.RecordBatch.from_arrays([pa.array(c) for c in columns], ["anchor", "question", "vec_id", "score"])

    order = Window.partitionBy("anchor", "question").orderBy(F.desc("score"), "vec_id")
    found = packed.select("vec_id", "label", "codes").mapInArrow(search, FOUND)
    return found.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= count)


def _anchor_blocks(anchors: DataFrame, layout: Layout) -> Iterator[AnchorBlock]:
    """Anchors by vec_id, ``ANCHOR_BLOCK`` at a time."""
    rest = anchors
    while (rows := rest.orderBy("vec_id").limit(ANCHOR_BLOCK).toArrow().combine_chunks()).num_rows:
        ids, labels = (rows.column(c).to_numpy() for c in ("vec_id", "label"))
        numbers = layout.unpack(layout.read(rows.column("codes")))
        ends = np.iinfo(np.int64)
        yield AnchorBlock(ids, labels, numbers, np.full((1, len(ids)), ends.min), np.full((1, len(ids)), ends.max), True)
        if len(ids) < ANCHOR_BLOCK:
            return
        rest = anchors.where(F.col("vec_id") > int(ids[-1]))


def _percent(score: np.ndarray, percent: int) -> np.ndarray:
    """The share rounded down, without the product of score and percent, which could overflow."""
    return score // 100 * percent + score % 100 * percent // 100


def hard_negatives(
    embeddings: DataFrame,
    is_anchor: Column,
    positives: int = 5,
    negatives: int = 5,
    low_percent: int = 80,
    high_percent: int = 100,
) -> DataFrame:
    """Hard negatives for each anchor and each of its best positives.

    ``embeddings`` has vec_id, embedding and label; ``is_anchor`` is a condition on vec_id. A component
    x counts as floor(256 * x), and a score is the inner product of two rows. An anchor's positives are
    the best other rows of its label. A negative has another label and a score between the two
    percentages of the positive's. Higher scores come first, then smaller ids. Returns ``RESULT``, with
    ranks from 1 for each anchor and positive; a positive without negatives has no row.

    Rows without an id, label or vector, or with a component that is null, not finite or 524,288 or
    more in size, take no part. Of rows that share an id the one with the smallest label, then code,
    counts. Shorter vectors count as ending in zeros. An empty table gives an empty result.
    """
    spark = embeddings.sparkSession
    tables = RunTables(spark, "hard_negatives")
    packed, layout = pack_vectors(embeddings, tables)
    results = [spark.createDataFrame([], RESULT)]
    if layout is None:
        return results[0]
    for block in _anchor_blocks(packed.where(is_anchor), layout):
        found = best_rows(packed, layout, block, positives).toArrow()
        anchor, place, vec_id, score = (found.column(c).to_numpy() for c in ("anchor", "rank", "vec_id", "score"))
        shape = (positives, len(block.ids))
        ids, best = np.zeros(shape, np.int64), np.zeros(shape, np.int64)
        low, high = np.ones(shape, np.int64), np.zeros(shape, np.int64)  # no score fits where no positive is
        ids[place - 1, anchor], best[place - 1, anchor] = vec_id, score
        low[place - 1, anchor] = -_percent(-score, low_percent)
        high[place - 1, anchor] = _percent(score, high_percent)
        asked = AnchorBlock(block.ids, block.labels, block.numbers, low, high, False)
        anchors, questions = np.tile(np.arange(shape[1]), positives), np.repeat(np.arange(positives), shape[1])
        columns = {
            "anchor": anchors,
            "question": questions,
            "anchor_id": block.ids[anchors],
            "positive_id": ids.reshape(-1),
            "positive_score": best.reshape(-1),
        }
        names = spark.createDataFrame(pa.table(columns))
        hits = best_rows(packed, layout, asked, negatives).join(names, ["anchor", "question"])
        results.append(
            tables.keep(
                hits.select(
                    "anchor_id",
                    "positive_id",
                    "rank",
                    F.col("vec_id").alias("negative_id"),
                    "positive_score",
                    F.col("score").alias("negative_score"),
                )
            )
        )
    return reduce(DataFrame.union, results)
