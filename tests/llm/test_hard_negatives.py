"""Hard negatives against scores of all pairs. Vectors are made up."""

import math
import random

import pytest
from pyspark.sql import functions as F

from fleetlake.llm import hard_negatives as hn

SCHEMA = "vec_id bigint, embedding array<float>, label int, score string, codes string"


def _plain(rows, is_anchor):
    usable = {}
    for vec_id, vector, label, *_ in rows:
        if vec_id is None or vector is None or label is None or any(x is None or not math.isfinite(x) for x in vector):
            continue
        usable[vec_id] = (label, [math.floor(256 * x) for x in vector])
    expected = []
    for anchor, (label, numbers) in usable.items():
        if not is_anchor(anchor):
            continue
        score = lambda i: sum(a * b for a, b in zip(numbers, usable[i][1], strict=False))
        ranked = sorted((i for i in usable if i != anchor), key=lambda i: (-score(i), i))
        for positive in [i for i in ranked if usable[i][0] == label][:5]:
            best = score(positive)
            close = [i for i in ranked if usable[i][0] != label and 80 * best <= 100 * score(i) <= 100 * best]
            expected += [(anchor, positive, n + 1, i, best, score(i)) for n, i in enumerate(close[:5])]
    return sorted(expected)


@pytest.mark.parametrize("block", [3, 4096])
def test_negatives_match_all_pairs(spark, monkeypatch, block):
    monkeypatch.setattr(hn, "ANCHOR_BLOCK", block)
    rng = random.Random(5)
    vector = lambda size, top: [rng.randrange(-8, 9) / 8 * top for _ in range(size)]
    rows = [(i, vector(rng.choice([12, 12, 12, 5]), rng.choice([1, 1, 1, 40])), rng.randrange(3)) for i in range(400)]
    rows += [(1000 + i, rows[20][1], i % 4) for i in range(60)]  # copies: many ties
    odd = [(2000, None, 1), (2010, [1.0, None], 1), (2020, [math.nan], 1), (2030, [math.inf], 1), (2040, [1.0], None)]
    rows = [(*row, "a", "b") for row in [*rows, *odd, (2050, [], 1), (2060, [0.0] * 12, 2), rows[20], (None, [1.0], 1)]]
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA).repartition(3), F.col("vec_id") % 10 == 0)
    assert sorted(map(tuple, found.collect())) == _plain(rows, lambda i: i % 10 == 0)


def test_large_components_are_exact(spark):
    rows = [(i, [500_000.0 - i, -400_000.0 + i] * 5, i % 2, "", "") for i in range(12)]
    found = hn.hard_negatives(spark.createDataFrame(rows, SCHEMA), F.col("vec_id") == 4)
    assert sorted(map(tuple, found.collect())) == _plain(rows, lambda i: i == 4)


def test_nothing_to_search(spark):
    empty = spark.createDataFrame([], SCHEMA)
    assert hn.hard_negatives(empty, F.lit(True)).count() == 0
    lone = spark.createDataFrame([(1, [0.5], 1, "", "")], SCHEMA)
    assert hn.hard_negatives(lone, F.lit(True)).count() == 0
