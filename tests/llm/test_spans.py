"""Secrets and personal data against plain regular expressions. All values are made up."""

import math
import random
import re
from collections import Counter

from pyspark.sql import functions as F

from fleetlake.llm import private_data, secrets
from fleetlake.llm.common import RunTables
from fleetlake.llm.spans import listed

SECRETS = {
    "assign": r"""(?i:password|passwd|secret|token|api_?key)["']?\x20*[:=]\x20*["']?([A-Za-z0-9+/_.=-]+)""",
    "access": "AKIA[A-Z0-9]+",
    "hex": "[0-9a-f]+",
}
PRIVATE = {
    "email": r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+",
    "ip": r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)",
    "card": r"[0-9]([\x20-]?[0-9])+",
    "phone": r"\+[0-9][\x20().0-9-]+[0-9]",
}


def _luhn(digits):
    doubled = [int(d) * (1 + i % 2) for i, d in enumerate(reversed(digits))]
    return sum(d - 9 * (d > 9) for d in doubled) % 10 == 0


def _valid(kind, match):
    text, digits = match[0], re.sub("[^0-9]", "", match[0])
    return {
        "assign": lambda: len(match[1]) >= 8,
        "access": lambda: len(text) >= 16,
        "hex": lambda: len(text) >= 32,
        "email": lambda: True,
        "ip": lambda: all(int(p) <= 255 for p in text.split(".")),
        "card": lambda: 12 <= len(digits) <= 19 and _luhn(digits),
        "phone": lambda: 9 <= len(digits) <= 15,
    }[kind]()


def _plain(patterns, text):
    kinds = list(patterns)
    found = [(m.start(), kinds.index(k), k, m.end()) for k in kinds for m in re.finditer(patterns[k], text or "") if _valid(k, m)]
    return ",".join(f"{k}:{a}:{b}" for a, _, k, b in sorted(found))


def _rows(parts, seed):
    rng = random.Random(seed)
    rows = [(i, "".join(rng.choice(parts) for _ in range(25))) for i in range(1500)]
    return [*rows, (-1, None), (-2, ""), (-2, "")]


def test_secrets_and_their_ledger(spark, tmp_path):
    parts = ["token", "=", ": ", '"', "'", " ", "api_key", "AKIA", "ABCDEFGH12345678", "abc", "0123456789abcdef" * 2, "é😀", "Secret", "=abcdefghijk"]
    rows, ledger = _rows(parts, 1), str(tmp_path / "ledger")
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    spans = listed({r.kind: F.col(r.kind) for r in secrets.BASE_RULES}).alias("spans")
    found = secrets.secret_scan(docs, ledger, secrets.BASE_RULES).select("doc_id", spans).collect()
    texts = dict(rows)
    assert len(found) == len(rows)
    assert all(r.spans == _plain(SECRETS, texts[r.doc_id]) for r in found)
    scanned = spark.read.parquet(ledger).count()
    assert scanned == len({text or "" for _, text in rows})
    again = secrets.secret_scan(docs, ledger, secrets.BASE_RULES).select("doc_id", spans).collect()
    assert sorted(again) == sorted(found) and spark.read.parquet(ledger).count() == scanned
    secrets.secret_scan(docs, ledger).count()  # new rules scan all blobs once more
    assert spark.read.parquet(ledger).count() == 2 * scanned


def test_personal_data(spark):
    parts = ["a@b.c", "@", ".", "d", "_", "%", "12", "255", "256", ".3", "4111 1111 1111 1111", "-", " ", "+", "+1 (555) 555-0101", "é😀", "1.2.3.4", "9"]
    rows = _rows(parts, 2)
    found = private_data.find_entities(spark.createDataFrame(rows, "doc_id bigint, text string"))
    found = found.select("doc_id", listed({k: F.col(k) for k in private_data.PATTERNS}).alias("spans")).collect()
    texts = dict(rows)
    assert len(found) == len(rows) and all(r.spans == _plain(PRIVATE, texts[r.doc_id]) for r in found)


def test_long_runs_take_linear_time(spark):
    rows = [(1, "a" * 200_000), (2, "1" * 200_000), (3, "a@b" + ".c" * 50_000), (4, "1 " * 50_000)]
    found = private_data.find_entities(spark.createDataFrame(rows, "doc_id bigint, text string"))
    assert {r.doc_id: len(r.email) for r in found.collect()} == {1: 0, 2: 0, 3: 1, 4: 0}


def test_words_that_disclose_an_entity_are_masked(spark):
    """The made-up nickname 'falconer' only ever stands by one address."""
    filler = "lorem ipsum dolor sit amet".split()
    rows = [(i, f"{filler[i % 5]} {i} falconer wrote from jo@mail.example.com {filler[(i + 2) % 5]}") for i in range(6)]
    rows += [(100 + i, "lorem ipsum dolor sit amet wrote from here") for i in range(60)] + [(None, None)]
    found = private_data.sanitise(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()
    assert len(found) == len(rows)
    for r in found:
        assert [t.text for t in r.term] == (["falconer"] if r.doc_id is not None and r.doc_id < 100 else [])
    assert {r.clean_text for r in found if r.doc_id == 0} == {"lorem 0  wrote from <email> dolor"}


def test_only_documents_with_personal_data_are_joined_to_words(spark):
    """A document's rows share their words, also one without the made-up address; all other texts stay in place."""
    rows = [(i, f"lorem {i} falconer wrote from jo@mail.example.com") for i in range(6)]
    rows += [(0, "falconer wrote from here"), (0, None), (None, "falconer, jo@mail.example.com"), (None, "falconer")]
    rows += [(100 + i % 50, "lorem ipsum dolor sit amet wrote from here") for i in range(100)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string")
    found = private_data.sanitise(docs).collect()
    terms = Counter((r.doc_id, len(r.email), tuple(t.text for t in r.term)) for r in found if r.doc_id is None or r.doc_id < 100)
    told = ("falconer",)
    assert terms == {**{(i, 1, told): 1 for i in range(6)}, (0, 0, told): 1, (0, 0, ()): 1, (None, 1, ()): 1, (None, 0, ()): 1}
    assert len(found) == len(rows) and all(r.term == [] for r in found if r.doc_id is not None and r.doc_id >= 100)

    tables = RunTables(spark, "private_data")
    personal, others = private_data.by_personal_data(tables.keep(private_data.find_entities(docs)), tables)
    assert (personal.count(), others.count()) == (9, 101)
    assert not re.search(r"Exchange (?:hash|range|RoundRobin)", others._jdf.queryExecution().executedPlan().toString())


def _disclosing(texts):
    """Words by document, from counts over all pairs of a value and a word."""
    words = {i: {w for w in re.split(r"[\W_]+", t.lower()) if len(w) > 1} for i, t in texts.items()}
    values = {i: {m.lower() for m in re.findall(PRIVATE["email"].replace("(", "(?:"), t)} for i, t in texts.items()}
    told = {}
    for value in set().union(*values.values()):
        held = [i for i in texts if value in values[i]]
        for word in set().union(*(words[i] for i in held)):
            both, word_docs = sum(word in words[i] for i in held), sum(word in w for w in words.values())
            if math.log(both / word_docs * len(texts) / len(held)) / math.log(len(texts) / len(held)) >= 0.8:
                for i in held:
                    told.setdefault(i, set()).update({word} & words[i])
    return {i: {w for w in found if not any(w in v for v in values[i])} for i, found in told.items()}


def test_rare_words_disclose_values_of_one_or_two_documents(spark, prose):
    """Made-up people: each address stands in one or two documents, and a nickname far from it."""
    texts = {i: prose(60) for i in range(300)}
    for i in range(20):
        for copy in range(1 + i % 2):
            texts[1000 + 2 * i + copy] = f"Nick{'abcdefghijklmnopqrst'[i]}son said: {prose(150)}. Mail p{i}@x.example, {prose(5)}"
    docs = spark.createDataFrame([(i, t, "") for i, t in texts.items()], "doc_id bigint, text string, word string")
    found = {r.doc_id: {t.text.lower() for t in r.term} for r in private_data.sanitise(docs).collect()}
    expected = _disclosing(texts)
    assert found == {i: expected.get(i, set()) for i in texts}
    assert all(len(words) == (i >= 1000) for i, words in found.items())  # the nickname and no common word


def test_words_disclose_values_of_many_documents(spark, prose):
    """A made-up help desk signs a fifth of all documents with its address and a name of its own."""
    texts = {i: prose(30) + (". Deskhelpson, desk@x.example" if i % 5 == 0 else "") for i in range(600)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = {r.doc_id: {t.text.lower() for t in r.term} for r in private_data.sanitise(docs).collect()}
    expected = _disclosing(texts)
    assert found == {i: expected.get(i, set()) for i in texts}
    assert all(("deskhelpson" in words) == (i % 5 == 0) for i, words in found.items())


def test_no_documents(spark, tmp_path):
    empty = spark.createDataFrame([], "doc_id bigint, text string")
    assert private_data.sanitise(empty).count() == 0
    assert secrets.secret_scan(empty, str(tmp_path / "ledger")).count() == 0
