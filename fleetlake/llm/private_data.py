"""Removal of personal data, and of the words that give it away.

Addresses and numbers are found by their form. Each value found is a protected entity. A word that is
rarely met in documents without the entity, wherever it stands in those with it, tells the reader who is
meant even when the entity itself is masked. The corpus shows how much: the disclosure of entity e by
word w is the pointwise mutual information log(P(e | w) / P(e)) as a share of the entity's own
information, log(1 / P(e)). It is 0 for an unrelated word and 1 for a word that only occurs with the
entity. Words above one threshold are generalised, above a higher one removed, in the documents that hold
the entity.
"""

from __future__ import annotations

from functools import reduce

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.common import RunTables, read_table, whole_text
from fleetlake.llm.spans import SPANS, listed, match_spans

#: Runs are matched whole, from their first character, so that long ones take linear time. An
#: address may also begin where the last one ended.
EMAIL = (
    r"(?:\G|(?<![A-Za-z0-9._%+-]))[A-Za-z0-9._%+-]++@[A-Za-z0-9-]++(?:\.[A-Za-z0-9-]++)++"
)
IP = r"(?<![0-9])[0-9]++(?:\.[0-9]++){3}"
CARD = r"[0-9](?:[\x20-]?[0-9]){11,}+"
PHONE = r"\+[0-9][\x20().0-9-]+[0-9]"
PATTERNS = {"email": EMAIL, "ip": IP, "card": CARD, "phone": PHONE}
WORD = r"[^\p{L}\p{N}]+"

GENERALISE_ABOVE = 0.8
REMOVE_ABOVE = 0.95


def _digits(text: Column) -> Column:
    return F.regexp_replace(text, "[^0-9]", "")


def _valid(kind: str, found: Column) -> Column:
    """Whether a match of a kind's pattern is one of the kind."""
    if kind == "email":
        return F.lit(True)
    if kind == "ip":
        parts = F.split(found, r"\.")
        return F.forall(parts, lambda p: F.coalesce(p.try_cast("bigint") <= 255, F.lit(False)))
    digits = _digits(found)
    if kind == "phone":
        return F.length(digits).between(9, 15)
    # Luhn: from the right, every second digit counts double, less 9 where that has two digits.
    doubled = F.transform(
        F.split(F.reverse(digits), ""),
        lambda d, i: F.when(i % 2 == 0, d.cast("int")).otherwise((d.cast("int") * 2) % 10 + (d.cast("int") * 2 / 10).cast("int")),
    )
    total = F.aggregate(doubled, F.lit(0), lambda a, d: a + d)
    return F.length(digits).between(12, 19) & (total % 10 == 0)


def find_entities(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, text (a null one empty) and the spans of each kind of ``PATTERNS``."""
    text = F.col("text")
    texts = docs.select("doc_id", whole_text(text).alias("text"))
    matches = texts.select(
        "doc_id", "text", *[F.regexp_extract_all(text, F.lit(p), F.lit(0)).alias(k) for k, p in PATTERNS.items()]
    )

    def spans(kind: str) -> Column:
        return F.filter(match_spans(text, F.col(kind), F.lit(PATTERNS[kind])), lambda s: _valid(kind, s["text"]))

    return matches.select("doc_id", "text", *[spans(k).alias(k) for k in PATTERNS])


def _words(text: Column) -> Column:
    return F.array_distinct(F.filter(F.split(F.lower(text), WORD), lambda w: F.length(w) > 1))


def by_personal_data(entities: DataFrame, tables: RunTables) -> tuple[DataFrame, DataFrame]:
    """The rows of documents with personal data, and all other rows.

    A row with personal data tells so itself. Only documents that have it in some of their rows and not in
    others are looked up by their id. They are few, so the texts needn't be shuffled for it.
    """
    own = F.size(F.concat(*PATTERNS)) > 0
    mixed = entities.groupBy("doc_id").agg(F.bool_or(own).alias("some"), F.bool_and(own).alias("every"))
    mixed = tables.keep(mixed.where("some AND NOT every").select("doc_id", F.col("some").alias("_mixed")))
    rows, personal = entities.join(mixed, "doc_id", "left"), F.coalesce(F.col("_mixed"), own)
    return rows.where(personal).drop("_mixed"), rows.where(~personal).drop("_mixed")


def disclosing_words(
    entities: DataFrame, personal: DataFrame, tables: RunTables, above: float = GENERALISE_ABOVE
) -> DataFrame:
    """Words of each document that reveal an entity in it: doc_id, word and disclosure.

    ``entities`` is a result of ``find_entities``, ``personal`` its rows of documents with personal data.
    Entities that stand in the same documents are revealed by the same words, so they are taken together.
    """
    held = F.concat(*[F.transform(k, lambda s: F.lower(s["text"])) for k in PATTERNS])
    mentions = tables.keep(personal.select("doc_id", F.explode(F.array_distinct(held)).alias("entity")))
    total = entities.select(F.count("*").alias("docs"))  # one row
    places = F.sum(F.xxhash64("doc_id").cast("decimal(38,0)"))
    known = mentions.groupBy("entity").agg(F.count("*").alias("entity_docs"), F.xxhash64(places).alias("group"))
    groups = tables.keep(mentions.join(known.join(F.broadcast(total)), "entity").drop("entity").distinct())

    # Counted by the words' hashes, which take less room than the words while they are shuffled.
    corpus = entities.select(F.explode(_words(F.col("text"))).alias("word"))
    corpus = corpus.groupBy(F.xxhash64("word").alias("hash")).agg(F.count("*").alias("word_docs"))
    words = personal.select("doc_id", F.explode(_words(F.col("text"))).alias("word")).withColumn("hash", F.xxhash64("word"))
    p_entity = F.col("entity_docs") / F.col("docs")
    disclosure = lambda both: F.when(p_entity < 1, F.log(both / F.col("word_docs") / p_entity) / -F.log(p_entity)).otherwise(0.0)
    # Even a word that stands in all documents of the entity tells nothing if it is common elsewhere.
    rated = words.join(corpus, "hash").join(groups, "doc_id").where(disclosure(F.least("entity_docs", "word_docs")) >= above)
    both = F.count("*").over(Window.partitionBy("group", "entity_docs", "hash"))
    rated = rated.withColumn("disclosure", disclosure(both)).where(F.col("disclosure") >= above)
    return rated.groupBy("doc_id", "word").agg(F.max("disclosure").alias("disclosure"))


def sanitise(docs: DataFrame) -> DataFrame:
    """Masks personal data and generalises or removes the words that disclose it.

    Returns one row per input row: doc_id; a column of spans (start, end, text) for each kind of
    personal data; ``term``, the spans of disclosing words; and ``clean_text``, in which personal data
    is replaced by its kind in angle brackets, a disclosing word by <term> or, above the higher
    threshold, by nothing. A null text counts as empty. The rows of one doc_id share their terms; rows
    without one have none.
    """
    tables = RunTables(docs.sparkSession, "private_data")
    entities = tables.keep(find_entities(docs))
    personal, others = by_personal_data(entities, tables)
    told = disclosing_words(entities, personal, tables)
    told = tables.keep(
        told.groupBy(F.col("doc_id").alias("_id")).agg(
            F.array_join(F.array_sort(F.collect_set("word")), "|").alias("words"),
            F.array_sort(F.collect_set(F.when(F.col("disclosure") >= REMOVE_ABOVE, F.col("word")))).alias("removed"),
        )
    )
    pattern = F.concat(F.lit(r"(?iu)(?<![\p{L}\p{N}])(?:"), F.col("words"), F.lit(r")(?![\p{L}\p{N}])"))
    found = personal.join(told, F.col("doc_id") == F.col("_id"), "left").unionByName(others, allowMissingColumns=True)
    found = found.withColumn("pattern", pattern)
    found = found.withColumn("matches", F.when(F.col("words").isNotNull(), F.regexp_extract_all("text", "pattern", F.lit(0))))
    known = F.concat(*[F.col(k) for k in PATTERNS])
    free = F.filter(
        match_spans(F.col("text"), F.col("matches"), F.col("pattern")),
        lambda t: ~F.exists(known, lambda s: (s["start"] < t["end"]) & (t["start"] < s["end"])),
    )
    found = found.withColumn("term", F.coalesce(free, F.array().cast(SPANS)))
    return found.select("doc_id", *PATTERNS, "term", _masked().alias("clean_text"))


def _masked() -> Column:
    """The text with every span replaced; of spans that overlap, the first to start is masked whole."""
    text = F.col("text")

    def mask(kind: str) -> Column:
        label = F.lit(f"<{kind}>")
        if kind == "term":
            gone = lambda s: F.array_contains("removed", F.lower(s["text"]))
            return F.transform("term", lambda s: F.struct(s["start"], s["end"], F.when(gone(s), "").otherwise(label).alias("mask")))
        return F.transform(kind, lambda s: F.struct(s["start"], s["end"], label.alias("mask")))

    spans = F.array_sort(reduce(lambda a, b: F.concat(a, b), [mask(k) for k in [*PATTERNS, "term"]]))

    def put(done: Column, s: Column) -> Column:
        gap = F.substring(text, (done["end"] + 1).cast("int"), F.greatest(s["start"] - done["end"], F.lit(0)).cast("int"))
        new = s["start"] >= done["end"]
        return F.struct(
            F.greatest(done["end"], s["end"]).alias("end"),
            F.concat(done["text"], gap, F.when(new, s["mask"]).otherwise("")).alias("text"),
        )

    start = F.struct(F.lit(0).cast("bigint").alias("end"), F.lit("").alias("text"))
    rest = lambda done: F.concat(done["text"], F.substring(text, (done["end"] + 1).cast("int"), F.length(text)))
    return F.when(F.size(spans) > 0, F.aggregate(spans, start, put, rest)).otherwise(text)


def run_private_data(spark: SparkSession, folder: str) -> DataFrame:
    """Finds personal data, and the words that disclose it, in every document."""
    found = sanitise(read_table(spark, folder, "documents"))
    base = {k: F.col(k) for k in PATTERNS}
    return found.select(
        "doc_id",
        *[F.size(spans).cast("bigint").alias(f"n_{kind}") for kind, spans in base.items()],
        F.sha2(listed(base), 256).alias("base_sha256"),
        listed({**base, "term": F.col("term")}).alias("spans"),
    )
