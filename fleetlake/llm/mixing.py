"""Mixes documents to target weights over a tree of domains, languages and sources.

A token budget is handed down the tree. At each node it is shared among the children by their target
weights. A child that can't fill its share, even when all its documents are used as often as allowed,
passes the shortage to its siblings; only what all siblings together can't take goes back to the
ancestors. A leaf then fills its budget from seeded epochs: each epoch is a random order of all its
documents, and the last epoch ends when the budget is reached.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from fleetlake.llm.common import RunTables, read_table, whole_text

LEVELS = ["domain", "lang", "source"]
#: Target weights of the children of any node of a level; others get 'other'. A source weighs as the
#: square root of its tokens, which lifts small sources.
TARGETS = {
    "domain": {"notes": 0.2, "articles": 0.5, "books": 0.3},
    "lang": {"en": 0.5, "de": 0.2, "fr": 0.2, "es": 0.1, "other": 0.05},
}
MAX_EPOCHS = 4
SEED = 17
#: Documents of a leaf's last epoch that are put in order together.
BUCKET_DOCS = 1_000


def domain_of(text: Column) -> Column:
    """Kind of a document by its length: notes, articles or books."""
    n = F.length(text)
    return F.when(n < 1000, "notes").when(n < 10_000, "articles").otherwise("books")


def with_leaves(docs: DataFrame) -> DataFrame:
    """Per row: doc_id, its leaf and its tokens, estimated as a quarter of its bytes, 1 at least.

    A null language or source is a child of its own, named ''.
    """
    text = whole_text(F.col("text"))
    return docs.select(
        "doc_id",
        domain_of(text).alias("domain"),
        F.coalesce(F.col("lang").cast("string"), F.lit("")).alias("lang"),
        F.coalesce(F.col("source").cast("string"), F.lit("")).alias("source"),
        F.greatest(F.ceil(F.octet_length(text) / 4), F.lit(1)).cast("bigint").alias("tokens"),
    )


def _weight(level: str, targets: dict[str, dict[str, float]]) -> Column:
    if level not in targets:
        return F.sqrt(F.col("supply").cast("double"))
    known = targets[level]
    pairs = [F.lit(x) for pair in known.items() for x in pair]
    return F.coalesce(F.element_at(F.create_map(*pairs), F.col(level)), F.lit(known.get("other", 0.0)))


def share_budget(children: DataFrame, parent: list[str]) -> DataFrame:
    """Adds ``granted``: each child's part of its parent's ``budget``.

    Children (weight, capacity) get parts in proportion to their weights, but none more than its
    capacity; what full children leave goes to their siblings by the same proportion.
    """
    # From the child that fills up first to the one that fills up last.
    fills_at = F.when(F.col("weight") > 0, F.col("capacity") / F.col("weight")).otherwise(float("inf"))
    order = Window.partitionBy(*parent).orderBy("fills_at", F.xxhash64(*children.columns))
    before = order.rowsBetween(Window.unboundedPreceding, -1)
    onward = order.rowsBetween(Window.currentRow, Window.unboundedFollowing)
    left = F.col("budget") - F.coalesce(F.sum("capacity").over(before), F.lit(0))
    ranked = children.withColumn("fills_at", fills_at)
    ranked = ranked.withColumn("rate", left / F.nullif(F.sum("weight").over(onward), F.lit(0.0)))
    rate = F.max(F.when(F.col("fills_at") > F.col("rate"), F.col("rate"))).over(Window.partitionBy(*parent))
    granted = F.least(F.col("capacity").cast("double"), F.coalesce(rate * F.col("weight"), F.col("capacity").cast("double")))
    return ranked.withColumn("granted", F.when(F.col("weight") > 0, granted).otherwise(0.0)).drop("fills_at", "rate")


def leaf_budgets(
    leaves: DataFrame, total_share: float, targets: dict[str, dict[str, float]] = TARGETS, max_epochs: int = MAX_EPOCHS
) -> DataFrame:
    """Tokens to take from each leaf: its levels, supply, n_docs and budget.

    ``leaves`` has one row per leaf (supply, n_docs); the whole budget is ``total_share`` of all supply.
    """
    # From the leaves up: a node can take what its weighted children can take together.
    nodes, levels = leaves.withColumn("capacity", F.col("supply") * max_epochs), []
    for depth in range(len(LEVELS), 0, -1):
        if depth < len(LEVELS):
            usable = F.sum(F.when(F.col("weight") > 0, F.col("capacity")).otherwise(0)).alias("capacity")
            nodes = nodes.groupBy(*LEVELS[:depth]).agg(F.sum("supply").alias("supply"), usable)
        nodes = nodes.withColumn("weight", _weight(LEVELS[depth - 1], targets))
        levels.append(nodes)
    budgets = leaves.agg((F.sum("supply") * total_share).alias("budget"))
    for depth, nodes in enumerate(reversed(levels), 1):
        parent, own = LEVELS[: depth - 1], LEVELS[:depth]
        nodes = nodes.join(budgets, parent) if parent else nodes.join(F.broadcast(budgets))  # one row at the root
        shared = share_budget(nodes, parent)
        budgets = shared.select(*own, F.col("granted").alias("budget"), *(["supply", "n_docs"] if own == LEVELS else []))
    return budgets


def mix(
    docs: DataFrame,
    total_share: float = 1.0,
    targets: dict[str, dict[str, float]] = TARGETS,
    max_epochs: int = MAX_EPOCHS,
    seed: int = SEED,
) -> DataFrame:
    """Which documents to train on, and how often, to meet the target weights.

    Returns a row for each use of a document: doc_id, domain, lang, source, tokens and epoch (from 0).
    A leaf's last epoch holds the documents that begin before its budget is reached. Empty and null
    texts count one token. Repeated rows are documents of their own; an empty table gives no rows.
    """
    tables, rows = RunTables(docs.sparkSession, "mixing"), with_leaves(docs)
    leaves = rows.groupBy(*LEVELS).agg(F.sum("tokens").alias("supply"), F.count("*").alias("n_docs"))
    plan = leaf_budgets(tables.keep(leaves), total_share, targets, max_epochs)
    full = F.floor(F.col("budget") / F.col("supply") + 1e-9).cast("int")
    plan = plan.select(
        *LEVELS,
        full.alias("full"),
        (F.col("budget") - full * F.col("supply")).alias("rest"),
        F.ceil(F.col("n_docs") / BUCKET_DOCS).alias("buckets"),
    )

    # The place of a document in the last epoch is a random number; its highest digits are a bucket.
    place = F.xxhash64(F.lit(seed), F.col("full"), F.col("doc_id")) / F.lit(2.0**64) + 0.5
    placed = rows.join(tables.keep(plan), LEVELS).withColumn("place", place)
    placed = placed.withColumn("bucket", F.least(F.floor(F.col("place") * F.col("buckets")), F.col("buckets") - 1))
    key = [*LEVELS, "bucket"]
    sums = placed.groupBy(*key).agg(F.sum("tokens").alias("bucket_tokens"))
    running = F.sum("bucket_tokens").over(Window.partitionBy(*LEVELS).orderBy("bucket"))
    sums = sums.select(*key, (running - F.col("bucket_tokens")).alias("begin"), running.alias("end"))

    known = placed.join(tables.keep(sums), key)
    out = ["doc_id", *LEVELS, "tokens"]
    whole = known.withColumn("uses", F.col("full") + (F.col("end") <= F.col("rest")).cast("int"))
    whole = whole.where(F.col("uses") > 0).select(*out, F.explode(F.sequence(F.lit(0), F.col("uses") - 1)).alias("epoch"))
    # Only the bucket in which a leaf's budget ends has to be put in order.
    ending = known.where((F.col("begin") < F.col("rest")) & (F.col("end") > F.col("rest")))
    start = F.sum("tokens").over(Window.partitionBy(*key).orderBy("place", "doc_id").rowsBetween(Window.unboundedPreceding, 0))
    ending = ending.withColumn("start", F.col("begin") + start - F.col("tokens")).where(F.col("start") < F.col("rest"))
    return whole.unionByName(ending.select(*out, F.col("full").alias("epoch")))


def mixed_documents(docs: DataFrame, total_share: float = 0.9) -> DataFrame:
    """The documents, all columns, that bring a share of the corpus closest to the target weights.

    Every document is used once at most. Rows that share an id stay or go together; rows without one
    stay.
    """
    chosen = mix(docs, total_share, max_epochs=1).select(F.col("doc_id").alias("_chosen")).distinct()
    return docs.join(RunTables(docs.sparkSession, "mixing").keep(chosen), F.col("doc_id") == F.col("_chosen")).drop(
        "_chosen"
    ).unionByName(docs.where(F.col("doc_id").isNull()))


def run_mixing(spark: SparkSession, folder: str) -> DataFrame:
    """Mixes all documents to the target weights, with as many tokens as there are."""
    return mix(read_table(spark, folder, "documents"))
