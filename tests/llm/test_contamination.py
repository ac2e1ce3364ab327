import random

from fleetlake.llm.contamination import contaminated, without_contaminated

QUESTION = "Anna has 12 apples and gives 5 apples to Ben. How many apples does Anna still have?"
ITEMS = [(1, QUESTION), (1, QUESTION), (2, None), (3, "too short")]


def _found(spark, texts, **options):
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    return sorted((r.doc_id, r.item_id, r.changed_slots > 0) for r in contaminated(docs, items, **options).collect())


def test_changed_numbers_and_names_are_found(spark, prose):
    changed = "Maria has 30 apples and gives 7 apples to Tom. How many apples does Maria still have?"
    texts = [
        (1, f"{prose(50)}. {QUESTION} {prose(50)}"),
        (2, f"{prose(50)}. {changed}"),
        (3, changed.replace("Maria still", "Peter still")),  # who still has apples isn't who had them
        (4, prose(200)),
        (5, None),
        (6, ""),
        (7, "Anna has 12 apples and gives 5 apples to Ben."),
    ]
    assert _found(spark, texts) == [(1, 1, False), (2, 1, True)]
    assert _found(spark, texts, block_items=1) == [(1, 1, False), (2, 1, True)]


def test_letters_in_any_case_are_found(spark, prose):
    texts = [
        (1, f"{prose(50)}. {QUESTION.upper()} {prose(50)}"),
        (2, QUESTION.lower()),
        (3, QUESTION.title()),
        (4, QUESTION.upper().replace("12", "30")),
        (5, prose(200).upper()),
    ]
    assert _found(spark, texts) == [(1, 1, False), (2, 1, False), (3, 1, False), (4, 1, True)]


def test_added_words_and_longer_names_keep_slots_in_line(spark, prose):
    changed = "Maria has 30 apples and gives 7 apples to Tom. How many apples does Maria still have?"
    long = f"{prose(40)}. {changed}"
    items = spark.createDataFrame([(1, long)], "item_id bigint, text string")
    texts = [
        (1, long.replace("and gives", "and then gives")),
        (2, long.replace("many apples", "apples")),
        (3, long.replace("Maria", "Mary Ann").replace("30", "12")),
        (4, f"{prose(60)}. {long.replace('and gives', 'and then gives')} {prose(60)}"),
        (5, long.replace("and gives", "and then gives").replace("Maria", "Eva").replace("30", "44").replace("Tom", "Bo")),
        (6, prose(90)),
    ]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string")
    assert sorted(r.doc_id for r in contaminated(docs, items).collect()) == [1, 2, 3, 4, 5]


def test_short_questions_and_questions_of_numbers(spark, prose):
    items = [(1, "Compute 3, 4, 5, 6, 7 and 8"), (2, "Who wrote Hamlet?"), (3, "Why?"), (4, "!?"), (5, "12")]
    texts = [
        (1, f"{prose(60)} compute 3, 4, 5, 6, 7 and 8 {prose(60)}"),
        (2, f"{prose(60)}. who wrote HAMLET? {prose(60)}"),
        (3, "Compute 3, 4, 5, 6, 7 and 9"),
        (4, "I know who wrote Hamlet. That is why."),
        (5, "He asked: why?"),
        (6, "Who wrote Hamlet"),
        (7, "Who wrote"),
        (8, "Hamlet?"),
        (9, "There were 12 of them"),
        (10, "Compute 3, 4, 5, 6, 7 and"),
        (11, "8"),
    ]
    docs = spark.createDataFrame(texts, "doc_id bigint, text string").coalesce(1)
    found = contaminated(docs, spark.createDataFrame(items, "item_id bigint, text string")).collect()
    assert sorted((r.doc_id, r.item_id) for r in found) == [(1, 1), (2, 2), (5, 3), (6, 2)]


def test_word_for_word_copies_against_a_plain_search(spark):
    """Every question that stands in a text in full is found, whatever its length and wherever it is."""
    rng = random.Random(10)
    words = "how many 3 4 17 apples does Anna km the Ben is of 5 kg why river stone lamp".split()
    items = {i: " ".join(rng.choice(words) for _ in range(rng.randrange(1, 12))) for i in range(60)}
    texts = {}
    for i in range(500):
        held = rng.sample(list(items), rng.randrange(3))
        filler = lambda: " ".join(rng.choice(["cloud", "paper", "north", "Silver"]) for _ in range(rng.randrange(9)))
        texts[i] = ". ".join([filler(), *[f"{items[k]}. {filler()}" for k in held]])
    plain = lambda text: [s.strip().lower() for s in text.split(".")]
    expected = {(i, k) for i, text in texts.items() for k, item in items.items() if item.lower() in plain(text)}
    docs = spark.createDataFrame(list(texts.items()), "doc_id bigint, text string")
    found = contaminated(docs, spark.createDataFrame(list(items.items()), "item_id bigint, text string"), 25)
    assert expected <= {(r.doc_id, r.item_id) for r in found.collect()} and len(expected) > 300


def test_clean_documents_stay(spark, prose):
    docs = spark.createDataFrame([(1, QUESTION, 0), (2, prose(30), 1), (None, QUESTION, 2)], "doc_id bigint, text string, item_id int")
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    assert sorted(r.item_id for r in without_contaminated(docs, items).collect()) == [1, 2]
    assert without_contaminated(docs, items.limit(0)).count() == 3
    assert contaminated(docs.limit(0), items).count() == 0
