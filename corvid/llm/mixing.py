"""Mixing sources to target weights: hierarchical token budgets over a tree of sources.

The tree's levels are columns, such as domain, language and source. A budget of tokens flows
from the root to the leaves by the weights of siblings. A branch that has fewer tokens than
its share (its documents may be used ``max_epochs`` times) gets what it has; the rest goes to
its siblings, and only what all of them can't take goes to the level above.

A leaf's budget is spent in seeded epochs: each epoch orders the documents anew by a hash,
all but the last are used whole, and the last one gives its longest prefix within the budget.
The prefix is found from token sums of hash ranges; only the range in which it ends is
ordered document by document, so a leaf may hold any share of all rows.

NULL labels form branches of their own. NULL and empty texts have no tokens. Repeated rows
are documents of their own; ties in the hash are broken by doc_id.
"""

from __future__ import annotations

from collections import defaultdict

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

RANGES = 4096


def token_estimate(text: str = "text") -> Column:
    """Tokens of a text, from its bytes (about four to a token)."""
    return F.coalesce(F.ceil(F.octet_length(text) / 4), F.lit(0)).cast("long")


def share_out(budget: float, weights: dict, room: dict) -> dict:
    """Split ``budget`` by ``weights``, nobody getting more than its ``room``."""
    given, open_ = dict.fromkeys(weights, 0.0), {k for k, w in weights.items() if w > 0 and room[k] > 0}
    while open_ and budget > 1e-9:
        total = sum(weights[k] for k in open_)
        full = {k for k in open_ if budget * weights[k] / total >= room[k] - given[k]}
        if not full:
            for k in open_:
                given[k] += budget * weights[k] / total
            break
        for k in full:
            budget -= room[k] - given[k]
            given[k] = room[k]
        open_ -= full
    return given


def leaf_budgets(supply: dict[tuple, int], budget: float, weights: dict[tuple, float], max_epochs: int) -> dict[tuple, float]:
    """Budget of each leaf. ``supply`` has tokens by path from the root, ``weights`` the weight
    of any node by its path (1 if it isn't named)."""
    room: dict[tuple, float] = defaultdict(float)
    children: dict[tuple, set] = defaultdict(set)
    for path, tokens in supply.items():
        for depth in range(len(path) + 1):
            room[path[:depth]] += tokens * max_epochs
            if depth:
                children[path[:depth - 1]].add(path[:depth])
    given, level = {(): min(budget, room[()])}, [()]
    while level:
        node = level.pop()
        below = sorted(children.get(node, ()), key=repr)
        given |= share_out(given[node], {c: weights.get(c, 1.0) for c in below}, room)
        level += below
    return {path: given[path] for path in supply}


def mix_sources(docs: DataFrame, levels: dict[str, Column], weights: dict[tuple, float], budget_share: float = 0.9,
                max_epochs: int = 1, seed: int = 17, tokens: Column | None = None) -> DataFrame:
    """``docs`` repeated or left out so that their tokens follow the tree's ``weights``.

    ``levels`` names the tree's columns from the root on. The budget is ``budget_share`` of
    all tokens. Columns ``mix_tokens`` and ``mix_epoch`` (from 0) are added.
    """
    spark = docs.sparkSession
    leaf = F.to_json(F.array(*(F.coalesce(c.cast("string"), F.lit("\0")) for c in levels.values())))
    rows = docs.withColumns({"mix_leaf": leaf, "mix_tokens": tokens if tokens is not None else token_estimate()})
    named = {r.mix_leaf: r for r in rows.groupBy("mix_leaf").agg(
        F.sum("mix_tokens").alias("tokens"), *(F.first(c).alias(f"level{i}") for i, c in enumerate(levels.values()))).collect()}
    supply = {tuple(r[f"level{i}"] for i in range(len(levels))): r.tokens for r in named.values()}
    path_of = {k: tuple(r[f"level{i}"] for i in range(len(levels))) for k, r in named.items()}
    budgets = leaf_budgets(supply, budget_share * sum(supply.values()), weights, max_epochs)
    plan = [(k, int(budgets[p] // supply[p]), int(budgets[p] % supply[p])) for k, p in path_of.items() if supply[p]]
    leaves = spark.createDataFrame(plan, "mix_leaf string, mix_whole int, mix_rest long")  # one row for each leaf

    rows = rows.join(F.broadcast(leaves), "mix_leaf").withColumn("mix_order", F.xxhash64(F.lit(seed), "mix_whole", "doc_id"))
    rows = rows.withColumn("mix_range", F.shiftrightunsigned("mix_order", 52))
    sums = rows.groupBy("mix_leaf", "mix_rest", "mix_range").agg(F.sum("mix_tokens").alias("n"))
    before = Window.partitionBy("mix_leaf").orderBy("mix_range").rowsBetween(Window.unboundedPreceding, -1)
    edge = (sums.withColumn("mix_before", F.coalesce(F.sum("n").over(before), F.lit(0)))
            .where("mix_before + n > mix_rest and mix_before <= mix_rest")
            .groupBy("mix_leaf").agg(F.min(F.struct("mix_range", "mix_before")).alias("mix_edge")))
    rows = rows.join(F.broadcast(edge), "mix_leaf", "left")  # one row for each leaf

    position = F.col("mix_range") - F.coalesce(F.col("mix_edge.mix_range"), F.lit(RANGES))
    whole = rows.select("*", F.explode(F.sequence(F.lit(0), F.col("mix_whole"))).alias("mix_epoch")).where(
        (F.col("mix_epoch") < F.col("mix_whole")) | (position < 0))
    along = Window.partitionBy("mix_leaf").orderBy("mix_order", "doc_id").rowsBetween(Window.unboundedPreceding, 0)
    last = (rows.where(position == 0).withColumn("mix_sum", F.sum("mix_tokens").over(along))
            .where("mix_edge.mix_before + mix_sum <= mix_rest").withColumn("mix_epoch", F.col("mix_whole")))
    kept = [*(c for c in docs.columns if c not in ("mix_tokens", "mix_epoch")), "mix_tokens", "mix_epoch"]
    return whole.select(*kept).unionByName(last.select(*kept))
