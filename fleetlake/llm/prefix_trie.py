"""Prefix trie of conversations: which beginnings they share, and what storing those once would save.

Turns are replaced by their numbers in a dictionary, and the distinct sequences of numbers are put in
order over the cluster. Each run of neighbours in that order is a shard with a ternary search tree of
its own, balanced by inserting the middle sequence first. Going through the tree adds up members,
leaves and savings. Only nodes on the path of a shard's first or last sequence can continue in another
shard. These few boundary nodes are merged at the end, neighbouring shards first.
"""

from __future__ import annotations

import hashlib
from collections.abc import Callable, Iterable, Iterator
from dataclasses import dataclass, replace

import pyarrow as pa
from pyspark import TaskContext
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlake.llm.common import RunTables, whole_text

#: Turns in a shard, which bounds the memory of a task, and neighbours merged at a time.
SHARD_TURNS = 100_000
MERGE_WIDTH = 256
NODES = (
    "conv_id bigint, depth bigint, parent_conv_id bigint, n_convs bigint, n_children bigint, n_leaves bigint, "
    "saved_tokens bigint, sequence binary"
)
#: ``key`` is set for nodes that were on a boundary, and ``parent`` for their children. ``place`` orders
#: the ranges of sequences; a node that may go on in another range is on the first or last path of its own.
PARTS = NODES + ", chars bigint, key binary, parent binary, place bigint, first boolean, last boolean"
PART_NAMES = [field.split()[0] for field in PARTS.split(", ")]


@dataclass(slots=True)
class Node:
    """What is known of a node so far. Children that are on a boundary themselves aren't added up yet."""

    conv_id: int
    depth: int
    n_convs: int
    chars: int
    sequence: bytes | None = None
    n_children: int = 0
    n_leaves: int = 0
    saved_tokens: int = 0
    parent_conv_id: int | None = None
    key: bytes | None = None
    parent: bytes | None = None
    place: int = 0
    first: bool = False
    last: bool = False

    def close(self, above: Node | None) -> None:
        """Adds the finished node to the one above it."""
        self.n_leaves = self.n_leaves or 1
        self.saved_tokens += (self.n_convs - 1) * self.chars
        if above:
            above.n_children += 1
            above.n_leaves += self.n_leaves
            above.saved_tokens += self.saved_tokens


@dataclass
class Trie:
    """``nodes`` has a row for each node, and ``ends`` the ``sequence`` each conversation ends with.

    A node's ``sequence`` is null where no conversation ends.
    """

    nodes: DataFrame
    ends: DataFrame


class SearchTree:
    """Ternary search tree over sequences of turn numbers. Node 0 is the beginning, without a turn."""

    def __init__(self) -> None:
        self.code, self.low, self.high, self.below, self.above = [0], [0], [0], [0], [0]
        self.nodes: list[Node | None] = [None]

    def _add(self, code: int, above: int) -> int:
        for links in (self.low, self.high, self.below):
            links.append(0)
        self.code.append(code)
        self.above.append(above)
        self.nodes.append(None)
        return len(self.code) - 1

    def path(self, codes: list[int]) -> list[int]:
        """The nodes of a sequence, which are added where they are missing."""
        path = [0]
        for code in codes:
            above = path[-1]
            links, at = self.below, above
            while (found := links[at]) and self.code[found] != code:
                links, at = (self.low if code < self.code[found] else self.high), found
            if not found:
                found = links[at] = self._add(code, above)
            path.append(found)
        return path

    def order(self) -> Iterator[int]:
        """All nodes, each before those below it."""
        waiting = [0]
        while waiting:
            node = waiting.pop()
            yield node
            waiting += [n for n in (self.low[node], self.high[node], self.below[node]) if n]


def _middle_first(count: int) -> Iterator[int]:
    waiting = [(0, count)]
    while waiting:
        start, end = waiting.pop()
        if start < end:
            middle = (start + end) // 2
            yield middle
            waiting += [(start, middle), (middle + 1, end)]


def _path_keys(codes: list[int]) -> Iterator[bytes]:
    """A key for each beginning of the sequence, the empty one first."""
    state = hashlib.blake2b(digest_size=16)
    yield state.digest()
    for code in codes:
        state.update(code.to_bytes(8, "little"))
        yield state.digest()


def build_shard(rows: list[tuple[list[int], list[int], int, int, bytes]]) -> tuple[list[Node], list[Node]]:
    """Finished nodes and boundary nodes of a run of sequences in their order.

    A row has the turns' numbers, their lengths, the count and smallest id of its conversations, and its key.
    """
    tree = SearchTree()
    for number in _middle_first(len(rows)):
        codes, lengths, count, smallest, sequence = rows[number]
        for depth, at in enumerate(tree.path(codes)):
            if node := tree.nodes[at]:
                node.n_convs += count
                node.conv_id = min(node.conv_id, smallest)
            else:
                node = tree.nodes[at] = Node(smallest, depth, count, lengths[depth - 1] if depth else 0)
        node.sequence = sequence
    for end in ("first", "last"):
        codes, above = rows[0 if end == "first" else -1][0], None
        for at, key in zip(tree.path(codes), _path_keys(codes), strict=True):
            node = tree.nodes[at]
            setattr(node, end, True)
            node.key, node.parent, above = key, above, key
    closed = []
    for at in reversed(list(tree.order())):
        node, above = tree.nodes[at], tree.nodes[tree.above[at]]
        if node.key is None:
            node.close(above)
            node.parent, node.parent_conv_id = above.key, None if above.key else above.conv_id
            closed.append(node)
    return closed, [node for node in tree.nodes if node.key]


def merge_ranges(nodes: Iterable[Node], whole: bool) -> tuple[list[Node], list[Node]]:
    """Finished nodes and remaining boundary nodes of neighbouring ranges, given in their order.

    ``whole`` says that there are no other ranges, so that all nodes can be finished.
    """
    nodes = sorted(nodes, key=lambda n: n.place)
    start, end = (nodes[0].place, nodes[-1].place) if nodes else (0, 0)
    merged: dict[bytes, Node] = {}
    for part in nodes:
        first, last = part.first and part.place == start, part.last and part.place == end
        node = merged.get(part.key)
        if node is None:
            merged[part.key] = replace(part, first=first, last=last)
            continue
        node.conv_id = min(node.conv_id, part.conv_id)
        node.sequence = node.sequence or part.sequence
        node.first, node.last = node.first or first, node.last or last
        for name in ("n_convs", "n_children", "n_leaves", "saved_tokens"):
            setattr(node, name, getattr(node, name) + getattr(part, name))
    closed, open_nodes = [], []
    for node in sorted(merged.values(), key=lambda n: -n.depth):
        if not whole and (node.first or node.last):
            open_nodes.append(node)
        else:
            node.close(merged.get(node.parent))
            closed.append(node)
    return closed, open_nodes


def _batch(nodes: list[Node], closed: bool) -> pa.RecordBatch:
    """Rows of ``PARTS``; only boundary nodes keep the marks of their paths."""
    types = {"sequence": pa.binary(), "key": pa.binary(), "parent": pa.binary(), "first": pa.bool_(), "last": pa.bool_()}
    columns = {n: pa.array([getattr(x, n) for x in nodes], types.get(n, pa.int64())) for n in PART_NAMES}
    if closed:
        columns |= {n: pa.nulls(len(nodes), pa.bool_()) for n in ("first", "last")}
    return pa.RecordBatch.from_pydict(columns)


def _shard_builder(shard_turns: int) -> Callable[[Iterator[pa.RecordBatch]], Iterator[pa.RecordBatch]]:
    def build(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        """Nodes of one task's sequences, which come in their order."""
        rows, turns, shards, boundary = [], 0, 0, []

        def shard() -> pa.RecordBatch:
            closed, edge = build_shard(rows)
            boundary.extend(replace(node, place=shards) for node in edge)
            return _batch(closed, True)

        for batch in batches:
            for row in zip(*[column.to_pylist() for column in batch.columns], strict=True):
                rows.append(row)
                turns += len(row[0]) + 1
                if turns >= shard_turns:
                    yield shard()
                    rows, turns, shards = [], 0, shards + 1
        if rows:
            yield shard()
        closed, edge = merge_ranges(boundary, False)
        place = TaskContext.get().partitionId()
        yield _batch(closed, True)
        yield _batch([replace(node, place=place) for node in edge], False)

    return build


def _group_merger(width: int, whole: bool) -> Callable[[pa.Table], pa.Table]:
    def merge(group: pa.Table) -> pa.Table:
        closed, edge = merge_ranges([Node(**row) for row in group.select(PART_NAMES).to_pylist()], whole)
        edge = [replace(node, place=node.place // width) for node in edge]
        return pa.Table.from_batches([_batch(closed, True), _batch(edge, False)])

    return merge


def _sequences(turns: DataFrame, conversations: DataFrame | None, tables: RunTables) -> DataFrame:
    """Each conversation's turns by their numbers in a dictionary: conv_id, sequence, codes, lengths."""
    role, text = whole_text(F.col("role")), whole_text(F.col("text"))
    content = F.unhex(F.sha2(F.concat_ws(":", F.length(role), role, text), 256))
    known = turns.where(F.col("conv_id").isNotNull())
    narrow = tables.keep(known.select("conv_id", "turn", content.alias("content"), F.length(text).alias("chars")))
    # Written, because a task that runs again could number the turns anew.
    words = narrow.groupBy("content").agg(F.first("chars").cast("bigint").alias("chars")).orderBy("content")
    dictionary = tables.keep(words.withColumn("code", F.monotonically_increasing_id()))
    turn = F.struct("turn", "code", "chars")
    coded = narrow.drop("chars").join(dictionary, "content").select("conv_id", turn.alias("turn"))
    if conversations is not None:
        ids = conversations.where(F.col("conv_id").isNotNull()).select("conv_id")
        coded = coded.unionByName(ids, allowMissingColumns=True)
    ordered = coded.groupBy("conv_id").agg(F.sort_array(F.collect_list("turn")).alias("turns"))
    codes = F.col("turns.code")
    return tables.keep(
        ordered.select(
            F.col("conv_id").cast("bigint").alias("conv_id"),
            F.unhex(F.sha2(F.array_join(codes, ","), 256)).alias("sequence"),
            codes.alias("codes"),
            F.col("turns.chars").alias("lengths"),
        )
    )


def prefix_trie(
    turns: DataFrame,
    conversations: DataFrame | None = None,
    shard_turns: int = SHARD_TURNS,
    merge_width: int = MERGE_WIDTH,
) -> Trie:
    """Trie of all conversations.

    ``turns`` has conv_id, turn, role and text; ``conversations``, if given, has the conv_id of further
    conversations, which may have no turns. A node stands for a beginning that conversations share, its
    members; the root stands for the empty one. Nodes have conv_id, the smallest member; depth, the number
    of turns; parent_conv_id, the parent's conv_id; n_convs, the members; n_children; n_leaves, the
    childless nodes in the subtree; saved_tokens, the code points saved in the subtree if each node's last
    turn were stored once; and sequence, which joins ``ends``. Subtrees include their top.

    A null role or text counts as empty. Turns are in the order of their numbers, null first; those with the
    same number, repeated rows included, are all kept, in the order of their content's hash. Rows without
    conv_id are left out. Without conversations there are no nodes.
    """
    tables = RunTables(turns.sparkSession, "prefix_trie")
    conversations = _sequences(turns, conversations, tables)
    distinct = conversations.groupBy("sequence").agg(
        F.first("codes").alias("codes"),
        F.first("lengths").alias("lengths"),
        F.count("*").alias("n_convs"),
        F.min("conv_id").alias("conv_id"),
    )
    ordered = distinct.select("codes", "lengths", "n_convs", "conv_id", "sequence").orderBy("codes")
    parts = tables.keep(ordered.mapInArrow(_shard_builder(shard_turns), PARTS))
    closed = parts.where(F.col("first").isNull())
    boundary = parts.where(F.col("first").isNotNull())
    whole = False
    while not whole:
        whole = (boundary.agg(F.max("place")).first()[0] or 0) < merge_width
        groups = boundary.groupBy(F.floor(F.col("place") / merge_width))
        merged = tables.keep(groups.applyInArrow(_group_merger(merge_width, whole), PARTS))
        closed = closed.union(merged.where(F.col("first").isNull()))
        boundary = merged.where(F.col("first").isNotNull())
    # Children of boundary nodes learn their parent's smallest member, which was open until now.
    edge = closed.where(F.col("key").isNotNull()).select(F.col("key").alias("parent"), F.col("conv_id").alias("above"))
    names = [field.split()[0] for field in NODES.split(", ")]
    waiting = closed.where(F.col("parent").isNotNull()).join(edge, "parent").withColumn("parent_conv_id", F.col("above"))
    nodes = closed.where(F.col("parent").isNull()).select(names).union(waiting.select(names))
    return Trie(nodes, conversations.select("conv_id", "sequence"))


def id_digests(rows: DataFrame, key: str, number: str) -> DataFrame:
    """SHA-256 of each key's numbers in ascending order, as decimals joined by commas: ``key``, ``digest``.

    A key's numbers may be any part of the table: they are joined piece by piece where they stand after
    sorting, and a task reads only the pieces of a key, one after the other.
    """
    kind = rows.schema[key].dataType.simpleString()

    def pieces(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            data = batch.to_pandas()
            lists = data.groupby(key, sort=False)[number].agg(["min", lambda n: ",".join(map(str, n))])
            columns = [pa.array(lists.index, batch.schema.field(0).type), *[pa.array(lists[c]) for c in lists]]
            yield pa.RecordBatch.from_arrays(columns, [key, "first", "piece"])

    def digests(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        current, state = None, None
        for batch in batches:
            names, found = [], []
            for name, piece in zip(batch.column(0).to_pylist(), batch.column(2).to_pylist(), strict=True):
                if state is not None and name == current:
                    state.update(b"," + piece.encode())
                    continue
                if state is not None:
                    names.append(current)
                    found.append(state.hexdigest())
                current, state = name, hashlib.sha256(piece.encode())
            yield pa.RecordBatch.from_arrays([pa.array(names, batch.schema.field(0).type), pa.array(found, pa.string())], [key, "digest"])
        if state is not None:
            yield pa.RecordBatch.from_pydict({key: [current], "digest": [state.hexdigest()]})

    ordered = rows.select(key, number).orderBy(key, number)
    joined = ordered.mapInArrow(pieces, f"{key} {kind}, first bigint, piece string")
    return joined.repartition(key).sortWithinPartitions(key, "first").mapInArrow(digests, f"{key} {kind}, digest string")
