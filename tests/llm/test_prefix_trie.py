"""Prefix tries against a plain dictionary of all beginnings. Turns are made up."""

import hashlib
import random

import pytest

from fleetlake.llm import prefix_trie as pt

COLUMNS = ["conv_id", "depth", "parent_conv_id", "n_convs", "n_children", "n_leaves", "saved_tokens"]


def _plain(conversations):
    """Rows of ``COLUMNS`` and the ids that end at the node."""
    members = {}
    for conv_id, turns in conversations.items():
        for depth in range(len(turns) + 1):
            members.setdefault(tuple(turns[:depth]), []).append(conv_id)
    children, leaves, saved = dict.fromkeys(members, 0), dict.fromkeys(members, 0), dict.fromkeys(members, 0)
    for node in sorted(members, key=len, reverse=True):
        leaves[node] = leaves[node] or 1
        saved[node] += (len(members[node]) - 1) * (len(node[-1][1]) if node else 0)
        if node:
            for counts, n in ((children, 1), (leaves, leaves[node]), (saved, saved[node])):
                counts[node[:-1]] += n
    rows = []
    for node, ids in members.items():
        parent = min(members[node[:-1]]) if node else None
        ends = tuple(sorted(i for i in ids if len(conversations[i]) == len(node)))
        rows.append((min(ids), len(node), parent, len(ids), children[node], leaves[node], saved[node], ends))
    return sorted(rows, key=lambda r: r[:2])


def _found(trie):
    ends = {}
    for row in trie.ends.collect():
        ends.setdefault(bytes(row.sequence), []).append(row.conv_id)
    rows = trie.nodes.collect()
    at = lambda r: tuple(sorted(ends[bytes(r.sequence)])) if r.sequence is not None else ()
    return sorted((tuple(r[c] for c in COLUMNS) + (at(r),) for r in rows), key=lambda r: r[:2])


def _conversations(rng):
    words = ["yes", "no", "é😀", "", "tell me more about it"]
    turn = lambda: (rng.choice(["user", "assistant", ""]), rng.choice(words))
    made = {i: [turn() for _ in range(rng.randrange(6))] for i in range(300)}
    made |= {1000 + i: [("user", "yes")] * 3 for i in range(200)}  # one conversation, many times
    made |= {2000 + i: [("user", "no")] * 40 + [turn()] for i in range(9)}  # long ones that part late
    return made | {3000: [], 3001: []}


@pytest.mark.parametrize(("shard", "width"), [(100_000, 256), (25, 2)])
def test_nodes_match_a_plain_dictionary(spark, shard, width):
    made = _conversations(random.Random(6))
    rows = [(i, None if n == 0 else n, role or None, text or None, 0, "") for i, turns in made.items() for n, (role, text) in enumerate(turns)]
    random.Random(7).shuffle(rows)
    schema = "conv_id bigint, turn bigint, role string, text string, depth int, code string"
    turns = spark.createDataFrame([*rows, (None, 1, "user", "lost", 0, "")], schema)
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", str(width > 2).lower())
    try:
        trie = pt.prefix_trie(turns, spark.createDataFrame([(i,) for i in made], "conv_id bigint"), shard, width)
        assert _found(trie) == _plain(made)
    finally:
        spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def test_shards_in_one_process():
    """Small shards and narrow merges give what one shard gives."""
    rng = random.Random(8)
    sequences = sorted({tuple(rng.randrange(3) for _ in range(rng.randrange(7))) for _ in range(150)})
    rows = [([*s], [c + 1 for c in s], rng.randrange(1, 4), i, bytes(s) + b"end") for i, s in enumerate(sequences)]
    view = lambda nodes: sorted((n.conv_id, n.depth, n.n_convs, n.n_children, n.n_leaves, n.saved_tokens) for n in nodes)
    closed, edge = pt.build_shard(rows)
    expected = view(closed + pt.merge_ranges(edge, True)[0])
    for size in (1, 4, 31):
        finished, ranges = [], []
        for place, start in enumerate(range(0, len(rows), size)):
            closed, edge = pt.build_shard(rows[start : start + size])
            finished += closed
            ranges.append([pt.replace(node, place=place) for node in edge])
        while len(ranges) > 1:
            groups, ranges = [ranges[i : i + 3] for i in range(0, len(ranges), 3)], []
            for place, group in enumerate(groups):
                closed, edge = pt.merge_ranges([n for part in group for n in part], len(groups) == 1)
                finished += closed
                ranges.append([pt.replace(node, place=place) for node in edge])
        assert view(finished) == expected


def test_repeated_rows_and_nothing(spark):
    schema = "conv_id bigint, turn bigint, role string, text string"
    turns = spark.createDataFrame([(1, 0, "user", "a"), (1, 0, "user", "a"), (2, 0, "user", "a")], schema)
    nodes = {tuple(r)[:7] for r in pt.prefix_trie(turns).nodes.collect()}
    assert nodes == {(1, 0, None, 2, 1, 1, 1), (1, 1, 1, 2, 1, 1, 1), (1, 2, 1, 1, 0, 1, 0)}
    assert pt.prefix_trie(turns.limit(0)).nodes.count() == 0


def test_digests_of_long_lists(spark):
    rows = [(bytes([i % 7]) if i % 3 else b"common", i) for i in range(-50, 30_000)]
    expected = {}
    for key, number in rows:
        expected.setdefault(key, []).append(str(number))
    found = pt.id_digests(spark.createDataFrame(rows, "list binary, number bigint").repartition(5), "list", "number").collect()
    assert {bytes(r.list): r.digest for r in found} == {k: hashlib.sha256(",".join(v).encode()).hexdigest() for k, v in expected.items()}
    assert len(found) == len(expected)
