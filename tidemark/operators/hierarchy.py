"""Adding up and counting along reporting lines: everything below each node, to any depth.

Links lead from a node to its parent. Following them one step at a time would take as many
rounds as the hierarchy is deep, and listing every pair of a node and its ancestors could take
the square of the nodes. Here links double instead: from parents to grandparents, then four
levels up, then eight. So the number of rounds grows with the logarithm of the depth, and each
round handles at most one row a node. Loops are found first and treated as one node.

Columns are ``node`` and ``parent``. Nulls are no links.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.sources.store import stored_once


def _kept(df: DataFrame) -> DataFrame:
    """Cut the lineage, so that plans stay small from round to round."""
    return stored_once(df, "hierarchy")


def loop_members(links: DataFrame) -> DataFrame:
    """Nodes that are their own ancestors: ``node, loop``, where ``loop`` is the smallest node of the loop.

    Every node has one parent at most. Nodes whose way up ends drop out as the links double.
    Once the steps taken are no fewer than the nodes left, each of those has arrived on its loop.
    """
    ahead = _kept(links.where("node <> parent").select("node", F.col("parent").alias("ahead"), F.col("parent").alias("least")))
    taken, left = 1, ahead.count()
    while taken < left:
        onward = ahead.select(F.col("node").alias("ahead"), F.col("ahead").alias("further"), F.col("least").alias("others"))
        ahead = _kept(ahead.join(onward, "ahead").select("node", F.col("further").alias("ahead"), F.least("least", "others").alias("least")))
        taken, left = 2 * taken, ahead.count()
    on_loop = ahead.select(F.col("ahead").alias("node")).distinct()
    return ahead.join(on_loop, "node", "left_semi").select("node", F.col("least").alias("loop"))


def merged_loops(links: DataFrame, nodes: DataFrame) -> tuple[DataFrame, DataFrame]:
    """The links between groups of nodes, and the ``group`` of every node: its loop's name, or its own."""
    groups = _kept(nodes.join(loop_members(links), "node", "left").select("node", F.coalesce("loop", "node").alias("group")))
    above = groups.select(F.col("node").alias("parent"), F.col("group").alias("above"))
    between = links.join(groups, "node").join(above, "parent").where(F.col("group") != F.col("above"))
    return between.select(F.col("group").alias("node"), F.col("above").alias("parent")), groups


def doubled_links(links: DataFrame) -> list[DataFrame]:
    """Links one, two, four and more levels up, as far as there are any. ``links`` has no loops and one parent a node."""
    levels = [_kept(links)]
    while not levels[-1].isEmpty():
        onward = levels[-1].select(F.col("node").alias("parent"), F.col("parent").alias("further"))
        levels.append(_kept(levels[-1].join(onward, "parent").select("node", F.col("further").alias("parent"))))
    return levels[:-1]


def added_up(values: DataFrame, levels: Sequence[DataFrame], by: Sequence[str] = ()) -> DataFrame:
    """Sums over each node and all nodes below it, for every combination of ``by``.

    ``values`` has ``node``, the columns of ``by``, and numbers. After the links of some level
    are used, a node holds the sums of everything less than twice that many levels below it.
    """
    sums = [F.sum(c).alias(c) for c in values.columns if c != "node" and c not in by]
    totals = values.groupBy("node", *by).agg(*sums)
    for links in levels:
        passed_on = totals.join(links, "node").drop("node").withColumnRenamed("parent", "node")
        totals = _kept(totals.unionByName(passed_on).groupBy("node", *by).agg(*sums))
    return totals


def ancestors(starts: DataFrame, levels: Sequence[DataFrame]) -> DataFrame:
    """``starts`` with further rows for every ancestor of each ``node``. Other columns are carried along."""
    reached = starts
    for links in levels:
        above = reached.join(links, "node").drop("node").withColumnRenamed("parent", "node")
        reached = _kept(reached.unionByName(above).distinct())
    return reached


def top_of(nodes: DataFrame, levels: Sequence[DataFrame]) -> DataFrame:
    """The highest ancestor of every ``node``, or the node itself: ``node, top``."""
    found = nodes.select("node", F.col("node").alias("top"))
    for links in reversed(levels):
        onward = links.select(F.col("node").alias("top"), F.col("parent").alias("higher"))
        found = found.join(onward, "top", "left").select("node", F.coalesce("higher", "top").alias("top"))
    return found


def counted_below(links: DataFrame, members: DataFrame) -> DataFrame:
    """How many ``members`` (column ``node``) are below each node, each counted once: ``node, below``.

    A node may have several parents here, and links may form loops. Nobody is below themselves.

    Up to the first node with several parents, the way up from a member is a single line, and
    members are summed along it. From there on, all members that met that node go the same ways,
    so only such nodes are paired with their ancestors.
    """
    links = _kept(links.where("node <> parent").distinct())
    forks = _kept(links.groupBy("node").count().where("count > 1").select("node"))
    single = links.join(forks, "node", "left_anti")
    nodes = links.select("node").union(links.select("parent")).distinct()
    between, groups = merged_loops(single, nodes)
    levels = doubled_links(between)
    own = _kept(groups.join(members.distinct().withColumn("is_member", F.lit(1)), "node", "left").select(
        "node", "group", F.coalesce("is_member", F.lit(0)).cast("long").alias("own")))
    inside = added_up(own.select(F.col("group").alias("node"), F.col("own").alias("total")), levels)

    # Which forks can be reached from a fork, in one stretch and then in any number of them. Forks are in no merged loop.
    starts = links.join(forks, "node").join(groups.select(F.col("node").alias("parent"), "group"), "parent").select(
        F.col("node").alias("fork"), F.col("group").alias("node"))
    stretch = _kept(ancestors(starts.distinct(), levels))
    onward = _kept(stretch.join(forks, "node", "left_semi").select("fork", F.col("node").alias("next")))
    reach, known = onward, -1
    while (found := reach.count()) != known:
        known = found
        further = reach.select(F.col("fork").alias("next"), F.col("next").alias("further"))
        reach = _kept(reach.union(reach.join(further, "next").select("fork", F.col("further").alias("next"))).distinct())
    beyond = reach.join(stretch.select(F.col("fork").alias("next"), "node"), "next").select("fork", "node")
    above_forks = _kept(stretch.select("fork", "node").union(beyond).distinct())

    # A node below a fork that is also above it shares a loop with it. What is below the node already is not counted again.
    tops = top_of(above_forks.select("node").distinct(), levels)
    met = inside.select(F.col("node").alias("fork"), F.col("total").alias("met"))
    extra = (above_forks.join(met, "fork").join(tops, "node").join(inside, "node")
             .groupBy("node").agg(F.sum(F.col("met") - F.when(F.col("top") == F.col("fork"), F.col("total")).otherwise(0)).alias("extra")))
    totals = inside.join(extra, "node", "left").select(F.col("node").alias("group"), (F.col("total") + F.coalesce("extra", F.lit(0))).alias("total"))
    return own.join(totals, "group").select("node", (F.col("total") - F.col("own")).alias("below"))
