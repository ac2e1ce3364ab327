import random

import numpy as np

from fleetlake.llm.language import fit_language_model, identify_language, language_runs, posteriors, with_language

# Made-up vocabularies of two languages.
VOCABULARY = {"aa": "thon ering wash thent only haste ofthe stond".split(), "bb": "ción ñaro queda laos mient obrero ésta ueco".split()}


def _text(rng, lang, n):
    return " ".join(rng.choice(VOCABULARY[lang]) + rng.choice(VOCABULARY[lang]) for _ in range(n))


def test_forward_backward_equals_the_plain_recursion():
    rng = np.random.default_rng(0)
    lengths = np.array([0, 1, 5, 64, 65, 300, 0, 129])
    factors = (rng.random((lengths.sum(), 3)) + 0.01).astype(np.float32)
    moves = (rng.random((3, 3)) + 0.01).astype(np.float32)
    found, start = posteriors(factors, moves, lengths), 0
    for n in lengths:
        ahead, state = [], np.ones(3) / 3
        for t in range(n):
            state = (state @ moves) * factors[start + t]
            state /= state.sum()
            ahead.append(state)
        back = np.ones(3)
        for t in reversed(range(n)):
            want = ahead[t] * back / (ahead[t] * back).sum()
            assert np.allclose(want, found[start + t], atol=1e-4)
            back = moves @ (back * factors[start + t])
            back /= back.sum()
        start += n


def test_documents_and_switched_passages(spark):
    rng = random.Random(2)
    langs = ["aa", "bb"]
    rows = [(i, _text(rng, langs[i % 2], 90), langs[i % 2]) for i in range(200)]
    schema = "doc_id bigint, text string, lang string"
    model = fit_language_model(spark.createDataFrame(rows, schema))
    new = [(i, _text(rng, langs[i % 2], 40), None) for i in range(100)]
    found = {r.doc_id: r for r in identify_language(spark.createDataFrame(new, schema), model).collect()}
    assert all(found[i].lang_pred == langs[i % 2] and 0 <= found[i].score <= 1 for i in found)
    mixed = [(1, " ".join([_text(rng, "aa", 50), _text(rng, "bb", 20), _text(rng, "aa", 50)]), None)]
    (row,) = language_runs(spark.createDataFrame(mixed, schema), model).collect()
    assert [(r.lang, r.first_word, r.n_words) for r in row.runs] == [("aa", 0, 50), ("bb", 50, 20), ("aa", 70, 50)]


def test_odd_rows_are_undetermined(spark):
    schema = "doc_id bigint, text string, lang string, _lang string, score double"
    docs = spark.createDataFrame([(1, None, "aa", "x", 1.0), (2, "", None, None, None), (3, "12 %", "aa", "x", 1.0)], schema)
    model = fit_language_model(docs)
    assert {(r.lang_pred, r.score) for r in identify_language(docs, model).collect()} == {("und", 0.0)}
    assert with_language(docs, model).count() == 0 and with_language(docs, model).columns == docs.columns
    empty = fit_language_model(docs.limit(0))
    assert empty.languages == () and identify_language(docs, empty).count() == 3
