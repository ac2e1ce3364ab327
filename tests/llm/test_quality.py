import random

from fleetlake.llm.quality import fit_quality, quality_scores


def _texts(rng, n):
    """Made-up prose (label 1) and made-up junk (label 0)."""
    words = "the river runs past old stones and green fields while people talk about bread music light".split()
    for i in range(n):
        if i % 3:
            yield i, " ".join(rng.choice(words) for _ in range(rng.randint(30, 200))) + ".", 1
        else:
            yield i, " | ".join(rng.choice(["##", "buy", "$$$", "%%%", "click", "***"]) for _ in range(rng.randint(30, 200))), 0


def test_held_out_documents_are_told_apart(spark):
    rows = list(_texts(random.Random(1), 600))
    docs = spark.createDataFrame([r[:2] for r in rows], "doc_id bigint, text string")
    labels = spark.createDataFrame([(r[0], r[2]) for r in rows if r[0] % 5], "doc_id bigint, quality int")
    scores = {r.doc_id: r.score for r in quality_scores(docs, fit_quality(docs, labels)).collect()}
    held_out = [(scores[i], label) for i, _, label in rows if i % 5 == 0]
    assert sum((s >= 0.5) == label for s, label in held_out) >= 0.95 * len(held_out)
    assert all(0 <= s <= 1 for s in scores.values())


def test_odd_rows_get_a_score(spark):
    docs = spark.createDataFrame([(1, None), (2, ""), (2, ""), (None, "x" * 200_000)], "doc_id bigint, text string")
    labels = spark.createDataFrame([(2, None), (None, 1)], "doc_id bigint, quality int")
    rows = quality_scores(docs, fit_quality(docs, labels)).collect()
    assert len(rows) == 4 and all(r.score == 0.5 for r in rows)
    assert quality_scores(docs.limit(0), fit_quality(docs, labels)).count() == 0
