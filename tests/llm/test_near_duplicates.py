import random
import re

import numpy as np

from fleetlake.llm.near_duplicates import accidental, components, near_duplicates, sketch, without_near_duplicates


def _shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", (text or "").lower())
    return frozenset(zip(words, words[1:])) if len(words) > 1 else frozenset(words)


def _classes(rows):
    sets = {i: _shingles(t) for i, t in rows}
    label = {i: i for i in sets}
    ids = [i for i in sets if sets[i]]
    for i in ids:
        for j in ids:
            both = len(sets[i] & sets[j])
            if i < j and 100 * both >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((label[i], label[j]))
                label = {k: low if v == high else v for k, v in label.items()}
    return {i: (len(sets[i]), label[i]) for i in sets}


def test_classes_equal_those_of_all_pairs(spark):
    """Groups of edited copies whose edits leave similarities on both sides of the limit."""
    rng = random.Random(5)
    words = [f"w{i}" for i in range(400)]
    rows = []
    for group in range(6):
        base = [rng.choice(words) for _ in range(rng.choice([6, 40, 150]))]
        for _ in range(rng.choice([2, 20, 60])):
            copy = list(base)
            for _ in range(rng.randint(0, len(base) // 9)):
                copy[rng.randrange(len(copy))] = rng.choice(words)
            rows.append((len(rows), " ".join(copy)))
    rows += [(900, None), (901, ""), (902, " \n"), (903, "One"), (904, "one"), (905, "one two"), (906, rows[0][1].upper())]
    found = near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in found} == _classes(rows)
    assert all(r.kept == (r.doc_id == r.component_id) for r in found)


def test_sketches_estimate_similarity():
    rng = np.random.default_rng(1)
    shared, a, b = (rng.integers(0, 2**63, n).astype(np.uint64) for n in (3000, 1000, 1000))
    agree = (sketch(np.union1d(shared, a)) == sketch(np.union1d(shared, b))).mean()
    chance = accidental(np.array([4000]), 4000)[0]
    assert 0 < chance < 1e-3 and abs((agree - chance) / (1 - chance) - 0.6) < 0.12


def test_components_of_a_long_chain(spark, tmp_path):
    edges = spark.createDataFrame([(i, i + 1) for i in range(60)] + [(100, 99), (100, 101)], "a bigint, b bigint")
    count = iter(range(1000))

    def keep(table):
        path = str(tmp_path / str(next(count)))
        table.write.parquet(path)
        return spark.read.parquet(path)

    found = {r.node: r["class"] for r in components(edges, keep).collect()}
    assert found == {**dict.fromkeys(range(61), 0), **dict.fromkeys((99, 100, 101), 99)}


def test_one_of_each_class_stays(spark):
    rows = [(1, "a b c", "x"), (1, "a b c", "x"), (2, "A b c", "y"), (3, None, "z"), (None, "a b c", "z"), (4, "d e", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, kept string")
    kept = without_near_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted((r.doc_id or 0) for r in kept.collect()) == [0, 1, 3, 4]
    assert without_near_duplicates(docs.limit(0)).count() == 0


def test_longer_shingles_keep_looser_copies(spark):
    words = [f"w{i}" for i in range(60)]
    near = " ".join([*words[:30], "other", *words[31:]])  # shares 57 of 61 pairs, 51 of 61 runs of five
    loose = " ".join("other" if i in (15, 45) else word for i, word in enumerate(words))  # 55 of 63, 46 of 66
    docs = spark.createDataFrame([(1, " ".join(words)), (2, near), (3, loose), (4, "a b c"), (5, "A b c")], "doc_id bigint, text string")
    assert sorted(r.doc_id for r in without_near_duplicates(docs).collect()) == [1, 4]
    assert sorted(r.doc_id for r in without_near_duplicates(docs, shingle_words=5).collect()) == [1, 3, 4]
