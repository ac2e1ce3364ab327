import hashlib

from fleetlake.llm.fingerprints import PIECE, fingerprints, lookup_table, peel, piece_digests, subtract


def _expected(rows):
    rows = sorted(((i is not None, i or 0, t or "") for i, t in rows))
    for at, (named, doc_id, text) in enumerate(rows):
        following, quarter = rows[(at + 1) % len(rows)][2], len(text) // 4
        edited = text[: len(text) - quarter] + following[:quarter]
        sets = [set(PIECE.findall(t)) for t in (text, edited, following)]
        near = [len(sets[0] & s) / len(sets[0] | s) if sets[0] | s else 1.0 for s in sets[1:]]
        yield doc_id if named else None, len(text), hashlib.sha256(edited.encode()).hexdigest(), *[round(n, 9) for n in near]


def test_likeness_equals_that_of_the_piece_sets(spark, prose):
    rows = [(i * 7, ". ".join(prose(12) for _ in range(i % 40))) for i in range(300)]
    rows += [(5, None), (6, ""), (None, "é😀 x. y"), (None, "a. b"), (8, prose(30_000))]
    found = fingerprints(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    got = [(r.doc_id, r.n_chars, r.edited_sha256, round(r.near_edited, 9), round(r.near_next, 9)) for r in found]
    assert sorted(got, key=str) == sorted(_expected(rows), key=str)


def test_subtracted_tables_give_the_differing_digests():
    a, b = piece_digests("one. two. three. four."), piece_digests("one. two. five.")
    first, second = peel(subtract(lookup_table(a), lookup_table(b)))
    assert set(first) == set(a) - set(b) and set(second) == set(b) - set(a)
    many = piece_digests(". ".join(map(str, range(500))))
    assert peel(subtract(lookup_table(many), lookup_table(b))) is None


def test_small_tables(spark):
    schema = "doc_id bigint, text string"
    assert fingerprints(spark.createDataFrame([], schema)).count() == 0
    (row,) = fingerprints(spark.createDataFrame([(1, "alone here")], schema)).collect()
    assert row.near_next == 1.0 and row.fingerprint.split(":")[0] == "1"
