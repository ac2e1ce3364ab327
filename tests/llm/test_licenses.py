import math
import random
import re

from fleetlake.llm.licenses import TEMPLATES, license_scan


def _words(text):
    return re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda c: c[0].lower(), text or ""))


def test_phrases_and_notices(spark):
    texts = [
        "First line.\nLicensed under the Apache License, Version 2.0.\nmore",
        "Licensed under CC BY-NC 4.0.",
        "the mit license and the MIT-License, und mit allem",
        "Permission is hereby\ngranted, free of charge, to any person obtaining a copy of this software and\nassociated "
        'documentation files (the "Software"), to deal in the Software without restriction',
        "GNU General Public Licence, nothing else; Ünder apache",
        None,
        "",
    ]
    rows = {r.doc_id: r for r in license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()}
    assert [rows[i].n_words for i in range(7)] == [len(_words(t)) for t in texts]
    assert [rows[i].labels for i in range(7)] == ["apache,apache-2.0", "cc-by,cc-by-nc-4.0", "mit", "mit", "", "", ""]
    assert [rows[i].n_base for i in range(7)] == [1, 1, 2, 0, 0, 0, 0]
    assert (rows[2].first_word, rows[2].last_word, rows[6].first_word) == (1, 5, None)
    assert rows[0].blocks[0].first_word == 2 and rows[4].score == 0 and rows[3].score >= 0.9


def test_every_template_meets_itself(spark):
    rows = [(i, f"some words\n{n}\nmore words") for i, n in enumerate(n for notices in TEMPLATES.values() for n in notices)]
    labels = [label for label, notices in TEMPLATES.items() for _ in notices]
    found = {r.doc_id: r.labels.split(",") for r in license_scan(spark.createDataFrame(rows, "doc_id bigint, text string")).collect()}
    assert all(labels[i] in found[i] for i in found) and len(found) == len(labels)


def test_words_of_a_notice_stand_together(spark):
    texts = [
        "licensed under CC BY 4.0, images licensed under CC BY-NC 4.0",
        "images licensed under CC BY-NC 4.0; text licensed under CC BY 4.0",
        "licensed under CC BY-NC 4.0",
        "released once; the license of MIT is under review",
        "Released under the well-known MIT License",
        "Released under the MIT License, " + "and so on " * 30_000,
    ]
    found = license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string")).collect()
    labels = {r.doc_id: r.labels for r in found}
    both = "cc-by,cc-by-4.0,cc-by-nc-4.0"
    assert labels == {0: both, 1: both, 2: "cc-by,cc-by-nc-4.0", 3: "", 4: "mit", 5: "mit"}


def _meets(text, notice, threshold=0.9):
    """Plain search: some run of a line as long as the notice allows holds enough of its words."""
    words, wanted = _words(text), _words(notice)
    room, needed = math.ceil(len(wanted) / threshold - 1e-9), math.ceil(threshold * len(set(wanted)) - 1e-9)
    return any(len(set(words[i : i + room]) & set(wanted)) >= needed for i in range(len(words)))


def test_join_finds_what_a_plain_search_finds(spark):
    rng = random.Random(9)
    notices = {"a": ["one two three four five six seven eight nine ten"], "b": ["red green blue"], "c": ["ten nine red red blue x y z w v"]}
    pool = " ".join(n for v in notices.values() for n in v).split() + ["other"]
    texts = []
    for _ in range(1500):
        base = rng.choice(list(notices.values()))[0].split()
        for _ in range(rng.randrange(4)):
            base.insert(rng.randrange(len(base) + 1), rng.choice(pool))
            if rng.random() < 0.4:
                base.pop(rng.randrange(len(base)))
        texts.append(" ".join(base))
    found = license_scan(spark.createDataFrame(list(enumerate(texts)), "doc_id bigint, text string"), notices).collect()
    expected = {i: ",".join(k for k, (n,) in notices.items() if _meets(t, n)) for i, t in enumerate(texts)}
    assert {r.doc_id: r.labels for r in found} == expected and len(set(expected.values())) > 3
