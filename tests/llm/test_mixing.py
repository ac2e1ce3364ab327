import math
import random

from fleetlake.llm import mixing

SCHEMA = "doc_id bigint, text string, lang string, source string"


def _fill(budget, children):
    """Water filling by repeated rounds: full children leave the rest to their siblings."""
    got, children = {}, dict(children)
    while children:
        weights = sum(w for w, _ in children.values())
        full = [k for k, (w, capacity) in children.items() if capacity <= budget * w / weights]
        if not full:
            return got | {k: budget * w / weights for k, (w, _) in children.items()}
        for k in full:
            got[k] = children[k][1]
        budget -= sum(children.pop(k)[1] for k in full)
    return got


def test_leaves_meet_their_budgets(spark):
    rng = random.Random(4)
    rows = [
        (i, "x" * int(rng.paretovariate(0.7) * 300), rng.choice(["en", "en", "en", "de", "xx", None]), f"s{int(rng.paretovariate(1)) % 4}")
        for i in range(1500)
    ]
    docs = spark.createDataFrame(rows, SCHEMA)
    leaves = {}
    for r in mixing.with_leaves(docs).collect():
        leaves.setdefault((r.domain, r.lang, r.source), []).append(r.tokens)
    supply = {leaf: sum(tokens) for leaf, tokens in leaves.items()}
    budgets = {(): float(sum(supply.values()))}
    for depth, level in enumerate(mixing.LEVELS):
        lower = {}
        for parent, budget in budgets.items():
            children = {}
            for leaf, tokens in supply.items():
                if leaf[:depth] == parent:
                    children[leaf[: depth + 1]] = children.get(leaf[: depth + 1], 0) + tokens
            targets = mixing.TARGETS.get(level)
            weight = lambda node, tokens: targets.get(node[-1], targets.get("other", 0)) if targets else math.sqrt(tokens)
            lower |= _fill(budget, {n: (weight(n, t), 4 * t) for n, t in children.items()})
        budgets = lower
    used = {leaf: 0 for leaf in leaves}
    seen = set()
    for r in mixing.mix(docs).collect():
        assert (r.doc_id, r.epoch) not in seen
        seen.add((r.doc_id, r.epoch))
        used[(r.domain, r.lang, r.source)] += r.tokens
    for leaf, budget in budgets.items():
        assert budget - 1 <= used[leaf] <= budget + max(leaves[leaf]), leaf


def test_children_without_weight_leave_their_parts_to_others(spark):
    """The articles are in a language without a weight, so the notes take the whole budget."""
    leaves = [("notes", "en", "a", 6000, 9), ("notes", "xx", "a", 500, 1), ("articles", "en", "a", 1000, 1), ("articles", "xx", "a", 9000, 1)]
    table = spark.createDataFrame(leaves, "domain string, lang string, source string, supply bigint, n_docs bigint")
    targets = {"domain": {"notes": 0.2, "articles": 0.8}, "lang": {"en": 1.0}}
    plan = mixing.leaf_budgets(table, 6000 / 16_500, targets, 1).collect()
    budgets = {(r.domain, r.lang): round(r.budget) for r in plan}
    assert budgets == {("notes", "en"): 5000, ("notes", "xx"): 0, ("articles", "en"): 1000, ("articles", "xx"): 0}


def test_odd_rows(spark):
    assert mixing.mix(spark.createDataFrame([], SCHEMA)).count() == 0
    rows = [(1, None, None, None), (None, "", "en", "a"), (None, "", "en", "a")]
    assert [r.tokens for r in mixing.mix(spark.createDataFrame(rows, SCHEMA), max_epochs=1).collect()] == [1, 1, 1]
