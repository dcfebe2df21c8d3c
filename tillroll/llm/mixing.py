"""Choose documents so that sources reach target weights in a token budget.

Sources form a tree, such as domain, language, source. The budget flows from
the root to the leaves. Among siblings it is divided by weight, but none gets
more than all its documents can give in ``max_epochs`` passes. What one sibling
cannot use goes to its siblings by their weights; only when all of them are
full does the shortage reach the parent's siblings.

Each leaf reads its documents epoch by epoch, each epoch in its own seeded
order, and stops where its budget ends: whole epochs, then a prefix of one more.

Only DataFrame functions are used. A leaf may hold any share of all documents:
the prefix is found by summing narrow ranges of the seeded order, and only the
range in which the budget ends is sorted.
"""

from __future__ import annotations

from collections.abc import Mapping, Sequence

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from tillroll.workspace import staged

#: Documents that a range of the seeded order holds on average.
RANGE_ROWS = 4096


def leaf_budgets(leaves: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], tokens: float, max_epochs: int) -> DataFrame:
    """``leaves`` (the level columns and ``supply``) with each leaf's ``budget`` in tokens."""
    room = leaves.withColumn("room", F.col("supply") * F.lit(float(max_epochs)))
    parents, above = room.agg(F.least(F.lit(float(tokens)), F.sum("room")).alias("budget")), []
    for depth, level in enumerate(levels, 1):
        own = weights.get(level, {})
        weight = F.lit(1.0)
        for name, x in own.items():
            weight = F.when(F.col(level) == name, float(x)).otherwise(weight)
        nodes = room.groupBy(*levels[:depth]).agg(F.sum("room").alias("room")).withColumn("weight", weight)
        nodes = nodes.join(parents, above) if above else nodes.join(parents)
        # siblings in the order in which they fill up as the common share per weight rises
        order = Window.partitionBy(*above).orderBy(F.coalesce(F.try_divide("room", "weight"), F.lit(float("inf"))), level)
        before = F.coalesce(F.sum("room").over(order.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
        heavier = F.sum("weight").over(order.rowsBetween(0, Window.unboundedFollowing))
        share = F.coalesce(F.try_divide(F.col("budget") - before, heavier), F.lit(0.0))
        nodes = nodes.withColumn("share", share)
        open_share = F.when(F.col("room") > F.col("share") * F.col("weight"), F.col("share"))
        final = F.first(open_share, ignorenulls=True).over(order.rowsBetween(Window.unboundedPreceding, 0))
        budget = F.least("room", F.coalesce(final * F.col("weight"), F.col("room")))
        parents = nodes.withColumn("given", budget).select(*levels[:depth], F.col("given").alias("budget"))
        above = list(levels[:depth])
    return leaves.join(parents, above)


def mix_sources(
    docs: DataFrame, levels: Sequence[str], weights: Mapping[str, Mapping[str, float]], tokens: float, max_epochs: int = 1, seed: int = 0
) -> DataFrame:
    """The chosen documents: the level columns, doc_id, epoch (from 0), n_tokens and taken.

    ``docs`` has a unique ``doc_id``, ``n_tokens`` and the columns ``levels``,
    root first; other columns are ignored. ``weights`` gives, for each level,
    the weights of its values; values not named weigh 1, and a weight of 0 takes
    nothing. Null level values form a branch of their own, written as an empty
    string. ``taken`` is below ``n_tokens`` only for the document in which a
    leaf's budget ends. Documents without tokens are never chosen. An empty table
    gives an empty result.
    """
    named = [F.coalesce(F.col(c).cast("string"), F.lit("")).alias(c) for c in levels]
    docs = docs.where("n_tokens > 0").select("doc_id", F.col("n_tokens").cast("long").alias("n_tokens"), *named)
    leaves = staged(docs.groupBy(*levels).agg(F.sum("n_tokens").alias("supply"), F.count("*").alias("members")), "mix-leaves")
    plan = leaf_budgets(leaves, levels, weights, tokens, max_epochs)
    plan = plan.withColumn("whole", F.floor(F.col("budget") / F.col("supply") + 1e-9))
    plan = plan.withColumn("rest", F.greatest(F.floor(F.col("budget") - F.col("whole") * F.col("supply") + 1e-6), F.lit(0)))
    plan = staged(plan.withColumn("ranges", F.ceil(F.col("members") / RANGE_ROWS)).drop("supply", "members", "budget"), "mix-plan")

    draw = F.xxhash64(F.lit(seed), F.col("whole"), F.col("doc_id"))
    placed = docs.join(plan, list(levels)).withColumn("draw", draw)
    placed = placed.withColumn("range", F.pmod(F.shiftright("draw", 24), F.col("ranges")))
    partial = placed.where("rest > 0")
    sums = partial.groupBy(*levels, "range", "rest").agg(F.sum("n_tokens").alias("size"))
    up_to = F.sum("size").over(Window.partitionBy(*levels).orderBy("range"))
    last = sums.withColumn("start", up_to - F.col("size")).where("start < rest").groupBy(*levels)
    last = last.agg(F.max("range").alias("last"), F.max("start").alias("start"))
    near = partial.join(last, list(levels)).where("range <= last")
    ends = F.sum("n_tokens").over(Window.partitionBy(*levels, "range").orderBy("draw", "doc_id"))
    cut = near.where("range = last").withColumn("left", F.col("rest") - F.col("start") - ends + F.col("n_tokens")).where("left > 0")
    columns = [*levels, "doc_id"]
    prefix = near.where("range < last").select(*columns, F.col("whole").alias("epoch"), "n_tokens", F.col("n_tokens").alias("taken"))
    prefix = prefix.union(cut.select(*columns, "whole", "n_tokens", F.least("n_tokens", "left")))
    epochs = placed.where("whole > 0").select(*columns, F.explode(F.sequence(F.lit(0).cast("long"), F.col("whole") - 1)), "n_tokens", "n_tokens")
    return epochs.union(prefix).toDF(*columns, "epoch", "n_tokens", "taken")
