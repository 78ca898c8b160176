"""Mix sources to target weights through a tree of budgets.

A token budget is handed down a tree, such as domain, language, source.  Each
node splits its budget by its children's weights; what a child cannot use, at
its most repeats, goes to its siblings, and only what a whole branch cannot use
goes to the branch's siblings.  Every leaf fills its allotment with whole
epochs of its documents and a prefix of one more, in a seeded order.
"""

from __future__ import annotations

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from merchantlake.llm.staging import staged

MAX_EPOCHS = 4
# A child's weight, unless given, is its supply of tokens to this power: below 1 lifts small sources.
SUPPLY_POWER = 0.9
# Documents of a leaf that are ordered together where its last epoch ends.
ORDERED_TOGETHER = 20_000

#: Rough number of tokens of a text: its space-separated parts, 1 at least.
TOKENS = "greatest(1, coalesce(size(split(text, ' ')), 1))"
#: Kind of text by length, as the top level of the tree.
DOMAIN = "CASE WHEN length(text) >= 8000 THEN 'long' WHEN length(text) >= 800 THEN 'medium' ELSE 'short' END"




def _joined(left: DataFrame, right: DataFrame, keys: list[str]) -> DataFrame:
    """Inner join that also matches null keys."""
    named = right.select(*(F.col(c).alias(f"_right_{c}" if c in keys else c) for c in right.columns))
    condition = F.lit(True)
    for key in keys:
        condition = condition & F.col(key).eqNullSafe(F.col(f"_right_{key}"))
    return left.join(named, condition).drop(*(f"_right_{k}" for k in keys))


def _split_budget(children: DataFrame, parents: list[str]) -> DataFrame:
    """``allotted`` of each child: its part of ``budget`` by ``weight``, never more than ``capacity``.

    Children fill up in the order of capacity per weight.  The first that does
    not fill up sets the tokens per weight for itself and all after it.
    """
    siblings = Window.partitionBy(*parents)
    ratio = F.col("capacity") / F.col("weight")
    filling = siblings.orderBy(ratio, "capacity", "child").rowsBetween(Window.unboundedPreceding, 0)
    full = F.sum("capacity").over(filling) - F.col("capacity")
    waiting = F.sum("weight").over(siblings) - F.sum("weight").over(filling) + F.col("weight")
    level = (F.col("budget") - full) / waiting
    return children.withColumn("_level", F.when(ratio > level, level)).withColumn(
        "_level", F.max("_level").over(siblings)).withColumn(
        "allotted", F.coalesce(F.least(F.col("capacity"), F.col("_level") * F.col("weight")), F.col("capacity"))).drop(
        "_level")


def allotments(leaves: DataFrame, levels: list[str], weights: Mapping[str, Mapping[str, float]] | None = None,
               budget: int | None = None, max_epochs: float = MAX_EPOCHS) -> DataFrame:
    """``leaves(*levels, supply)`` with the tokens ``allotted`` to each.

    ``weights`` maps a level to the weights of its values; a value that is not
    named there gets the smallest.  Without a ``budget`` it is the least with
    which no leaf would have to leave out a document.
    """
    nodes = {}
    for depth in range(1, len(levels) + 1):
        keys = levels[:depth]
        node = leaves.groupBy(*keys).agg(F.sum("supply").cast("double").alias("supply"))
        given = (weights or {}).get(levels[depth - 1])
        weight = F.pow("supply", F.lit(SUPPLY_POWER))
        if given:
            named = F.create_map(*(F.lit(x) for pair in given.items() for x in pair))
            weight = F.coalesce(named[F.coalesce(F.col(keys[-1]).cast("string"), F.lit(""))],
                                F.lit(float(min(given.values()))))
        nodes[depth] = node.withColumn("weight", weight).withColumn(
            "weight", F.col("weight") / F.sum("weight").over(Window.partitionBy(*keys[:-1])))

    top = leaves.agg(F.lit(float(budget or 0)).alias("allotted"))
    if budget is None:
        paths = nodes[1].withColumn("path", F.col("weight"))
        for depth in range(2, len(levels) + 1):
            paths = _joined(nodes[depth], paths.select(*levels[:depth - 1], F.col("path").alias("above")),
                            levels[:depth - 1]).withColumn("path", F.col("above") * F.col("weight"))
        top = paths.agg(F.max(F.col("supply") / F.col("path")).alias("allotted"))
    for depth in range(1, len(levels) + 1):
        keys = levels[:depth]
        children = _joined(nodes[depth], top.withColumnRenamed("allotted", "budget"), keys[:-1])
        children = children.withColumn("capacity", F.col("supply") * max_epochs).withColumn("child", F.col(keys[-1]))
        top = _split_budget(children, keys[:-1]).select(*keys, "allotted")
    return _joined(leaves, top, levels)


def mix_to_weights(docs: DataFrame, levels: Mapping[str, str], weights: Mapping[str, Mapping[str, float]] | None = None,
                   budget: int | None = None, max_epochs: float = MAX_EPOCHS, seed: int = 0,
                   tokens: str = TOKENS) -> DataFrame:
    """Rows of ``docs`` as often as the mixture takes them, with their ``epoch`` from 1.

    ``levels`` names the tree's levels from the top with an SQL expression for
    each; ``tokens`` is the expression for a row's length.  A leaf's last epoch
    ends with the document that reaches its allotment.  Null level values form
    leaves of their own.  Rows equal in all their columns count one by one but
    are taken or left together.  Without rows the result is empty.  A column of
    ``docs`` named ``epoch`` gives way.
    """
    names = [f"_level_{k}" for k in range(len(levels))]
    renamed = {given: name for given, name in zip(levels, names)}
    placed = docs.select(F.struct("*").alias("_doc"), *(F.expr(v).alias(renamed[k]) for k, v in levels.items()),
                         F.xxhash64(F.lit(seed), "doc_id", "text").alias("_row"), F.expr(tokens).alias("tokens"))
    narrow = staged(placed.select(*names, "_row", F.col("tokens").cast("long")), "mixing-lengths")
    placed = placed.drop("tokens")
    leaves = narrow.groupBy(*names).agg(F.sum("tokens").alias("supply"), F.count("*").alias("rows"))
    leaves = allotments(leaves, names, {renamed[k]: v for k, v in (weights or {}).items()}, budget, max_epochs)
    # Tolerates rounding, so that a leaf which is to be used up is.
    epochs = F.floor(F.col("allotted") / F.col("supply") + 1e-9)
    plan = staged(leaves.withColumn("epochs", epochs.cast("int")).withColumn(
        "wanted", F.greatest(F.lit(0.0), F.col("allotted") - F.col("epochs") * F.col("supply"))).withColumn(
        "wanted", F.when(F.col("wanted") > 1e-9 * F.col("supply"), F.col("wanted")).otherwise(0.0)).withColumn(
        "parts", F.ceil(F.col("rows") / ORDERED_TOGETHER)).select(*names, "epochs", "wanted", "parts"), "mixing-plan")

    # Where the last epoch of each leaf ends: first the part, then the document in it.
    order = F.xxhash64("_row", "epochs")
    last = _joined(narrow, plan.where("wanted > 0"), names).withColumn("_order", order).withColumn(
        "_part", F.pmod("_order", "parts"))
    sums = last.groupBy(*names, "_part", "wanted").agg(F.sum("tokens").alias("in_part"))
    running = Window.partitionBy(*names).orderBy("_part")
    ends = sums.withColumn("before", F.sum("in_part").over(running) - F.col("in_part")).where(
        (F.col("before") < F.col("wanted")) & (F.col("before") + F.col("in_part") >= F.col("wanted")))
    within = _joined(last.drop("wanted"), ends.drop("in_part"), [*names, "_part"])
    reached = F.sum("tokens").over(Window.partitionBy(*names).orderBy("_order")) - F.col("tokens")
    cuts = within.withColumn("_reached", reached).where(F.col("before") + F.col("_reached") < F.col("wanted")).groupBy(
        *names).agg(F.max("_part").alias("last_part"), F.max("_order").alias("last_order"))
    named = cuts.select(*(F.col(n).alias(f"_cut{n}") for n in names), "last_part", "last_order")
    condition = F.lit(True)
    for name in names:
        condition = condition & F.col(name).eqNullSafe(F.col(f"_cut{name}"))
    plan = staged(plan.join(named, condition, "left").select(*names, "epochs", "parts", "last_part", "last_order"),
                  "mixing-cuts")

    chosen = _joined(placed, plan, names).withColumn("_order", order).withColumn("_part", F.pmod("_order", "parts"))
    extra = (F.col("_part") < F.col("last_part")) | (
        (F.col("_part") == F.col("last_part")) & (F.col("_order") <= F.col("last_order")))
    times = F.col("epochs") + F.coalesce(extra, F.lit(False)).cast("int")
    return chosen.withColumn("_times", times).where("_times > 0").withColumn(
        "epoch", F.explode(F.sequence(F.lit(1), "_times"))).select(
        *(F.col(f"_doc.`{c}`") for c in docs.columns if c != "epoch"), "epoch")
