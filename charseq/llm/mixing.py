"""Mixing of sources to target weights, budgeted down a tree such as domain, language, source.

Each node shares its budget of tokens among its children by weight. A child that hasn't enough
tokens, even when repeated for ``max_epochs``, gives the rest to its siblings; only when the whole
family runs short does the rest go up to the siblings of the parent. A leaf then serves its budget
from epochs: every epoch has all its documents in an order of its own, drawn from the seed, and
the last one stops where the budget is reached.

No document's text moves: a leaf's choice comes down to how many epochs are full and to one cut
in the order of the last, and documents are compared with these.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from charseq.operators.joins import checked_broadcast
from charseq.session import materialize

CELL_BITS = 12
"""A leaf's order is first cut into 4096 cells, so no window holds more than one cell of documents."""


def word_count(text: Column) -> Column:
    """Words between white space; none in a null text."""
    return F.coalesce(F.regexp_count(text, F.lit(r"\S+")), F.lit(0)).cast("long")


def share_budget(nodes: DataFrame, parents: list[str], budget: str = "budget") -> DataFrame:
    """``nodes`` (``weight``, ``capacity`` and the parent's ``budget``) with ``given``: what each gets.

    Children of one parent get the same budget per weight, up to their capacity. Sorted by capacity
    per weight, those below that level are filled up, and all others share what is left.
    """
    fullness = F.col("capacity") / F.col("weight")
    family = Window.partitionBy(*parents).orderBy(fullness, "name")
    filled = F.coalesce(F.sum("capacity").over(family.rowsBetween(Window.unboundedPreceding, -1)), F.lit(0.0))
    open_weight = F.sum("weight").over(family.rowsBetween(0, Window.unboundedFollowing))
    level = (F.col(budget) - filled) / open_weight
    leveled = nodes.withColumn("_level", F.when(level <= fullness, level))
    reached = F.max("_level").over(Window.partitionBy(*parents))
    return leveled.withColumn("given", F.when(reached.isNull(), F.col("capacity")).otherwise(
        F.least(F.col("capacity"), reached * F.col("weight")))).drop("_level")


def leaf_budgets(leaves: DataFrame, levels: list[str], weights: dict[str, dict[str, float]], total: float,
                 max_epochs: int) -> DataFrame:
    """``leaves`` (``levels``, ``tokens``) with the ``budget`` of each, from ``total`` at the root."""
    known = leaves.withColumn("capacity", F.col("tokens").cast("double") * max_epochs)
    budgets = None
    for depth, level in enumerate(levels):
        parents, own = levels[:depth], weights.get(level, {})
        weight = F.lit(1.0)
        if own:
            listed = F.create_map(*(F.lit(x) for name, w in own.items() for x in (name, float(w))))
            weight = F.coalesce(F.element_at(listed, F.col(level)), F.lit(1.0))
        nodes = known.groupBy(*levels[:depth + 1]).agg(F.sum("capacity").alias("capacity")).withColumns(
            {"weight": weight, "name": F.col(level)}).where("weight > 0")
        nodes = nodes.join(budgets, parents) if parents else nodes.withColumn("budget", F.lit(float(total)))
        budgets = share_budget(nodes, parents or [F.lit(0)]).select(*levels[:depth + 1], F.col("given").alias("budget"))
    return leaves.join(budgets, levels)


def mix_documents(docs: DataFrame, levels: dict[str, str], weights: dict[str, dict[str, float]], share: float,
                  max_epochs: int = 1, seed: int = 0, id_col: str = "doc_id", text_col: str = "text",
                  epoch_col: str = "epoch") -> DataFrame:
    """Documents whose tokens add up to ``share`` of all tokens in ``docs``, mixed to ``weights``.

    ``levels`` names the levels of the tree from the top down, each with the SQL expression
    that tells a document's node. ``weights`` has, for some levels, the weights of nodes by name;
    all others weigh 1. Nodes that weigh 0 give nothing. Tokens are words between white space.

    Returns the rows of ``docs``, once for each epoch that includes them (``epoch_col``, from 0). An
    input column of that name is replaced. The last document of a leaf is included if at least half of
    it fits the budget.

    A null node has the name ''. Documents without words come along with every epoch that is
    full, and in the last one by their place. Rows that repeat an id go together. If all leaves run
    short, all documents come ``max_epochs`` times. An empty table gives an empty result.
    """
    names = [f"_{level}" for level in levels]
    node = {f"_{level}": F.coalesce(F.expr(e).cast("string"), F.lit("")) for level, e in levels.items()}
    sizes = materialize(docs.select(F.col(id_col).alias("id"), *(c.alias(n) for n, c in node.items()),
                                    word_count(F.col(text_col)).alias("tokens")), "token_counts")
    leaves = materialize(sizes.groupBy(*names).agg(F.sum("tokens").alias("tokens")), "leaves")
    total = leaves.agg(F.sum("tokens")).first()[0] or 0
    budgets = leaf_budgets(leaves, names, {f"_{k}": v for k, v in weights.items()}, total * share, max_epochs)
    full = F.when(F.col("tokens") > 0, F.floor(F.col("budget") / F.col("tokens") + 1e-9)).otherwise(0)
    plan = materialize(budgets.withColumn("full", full.cast("int")).withColumn(
        "rest", F.greatest(F.lit(0.0), F.col("budget") - F.col("full") * F.col("tokens"))).drop("tokens", "budget"), "mix_plan")

    # The cut of each leaf's last epoch: first its cell, then the document in it.
    place = F.xxhash64(F.lit(seed), "full", "id")
    cell = F.shiftrightunsigned("place", 64 - CELL_BITS).cast("int")
    placed = sizes.join(checked_broadcast(plan.where("rest > 0")), names).withColumn("place", place).withColumn("cell", cell)
    cells = placed.groupBy(*names, "cell", "rest").agg(F.sum("tokens").alias("in_cell"))
    before = Window.partitionBy(*names).orderBy("cell").rowsBetween(Window.unboundedPreceding, -1)
    cells = cells.withColumn("before", F.coalesce(F.sum("in_cell").over(before), F.lit(0)))
    last = cells.where("before < rest and before + in_cell >= rest").drop("rest", "in_cell")
    in_order = Window.partitionBy(*names).orderBy("place", "id")
    inside = placed.join(last, [*names, "cell"]).withColumn(
        "until", F.col("before") + F.sum("tokens").over(in_order) - F.col("tokens") / 2)
    cuts = inside.groupBy(*names).agg(
        F.min("cell").alias("last_cell"),
        F.max(F.when(F.col("until") <= F.col("rest"), F.struct("place", "id"))).alias("cut"))

    # One row for each leaf; documents stay where they are if these are few enough to send around.
    chosen = checked_broadcast(materialize(plan.join(cuts, names, "left"), "mix_cuts"))
    # Rows travel as one value, so that their columns may have any name.
    rows = docs.select(F.struct(*(F.col(c) for c in docs.columns if c != epoch_col)).alias("row"),
                       F.col(id_col).alias("id"), *(c.alias(n) for n, c in node.items()))
    found = rows.join(chosen, names).withColumn("place", place).withColumn("cell", cell)
    in_cell = (F.col("cell") == F.col("last_cell")) & (F.struct("place", "id") <= F.col("cut"))
    in_last = (F.col("rest") > 0) & F.coalesce((F.col("cell") < F.col("last_cell")) | in_cell, F.lit(False))
    epochs = F.col("full") + in_last.cast("int")
    return found.where(epochs > 0).select("row.*", F.explode(F.sequence(F.lit(0), epochs - 1)).alias(epoch_col))
