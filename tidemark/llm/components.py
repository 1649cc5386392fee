"""Connected components of a large graph, with every step a join or an aggregation."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tidemark.llm.frames import stored


def _shortcut(parents: DataFrame) -> DataFrame:
    """Let every node point to the end of its chain. Each pass halves the chains."""
    while True:
        up = parents.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
        jumped = stored(parents.join(up, "parent", "left").select(
            "node", F.coalesce("above", "parent").alias("parent"), F.col("above").isNotNull().alias("moved")), "parents")
        moved = jumped.filter("moved").isEmpty()
        parents = jumped.select("node", "parent")
        if moved:
            return parents


def components(links: DataFrame) -> DataFrame:
    """The component of every linked node: ``node, component``, named by its smallest node.

    ``links`` has columns ``a`` and ``b``. In each round every node joins its smallest
    neighbour, chains are shortened, and the links between the merged groups remain. The
    number of groups at least halves each time. An empty table gives an empty result.
    """
    turned = lambda a, b: [F.greatest(a, b).alias("a"), F.least(a, b).alias("b")]
    links = stored(links.select(*turned("a", "b")).filter("a <> b").distinct(), "links")
    found = None
    while True:
        merged = _shortcut(links.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("parent")))
        if found is None:
            found = merged
        else:
            later = merged.select(F.col("node").alias("parent"), F.col("parent").alias("above"))
            found = found.join(later, "parent", "left").select("node", F.coalesce("above", "parent").alias("parent")).unionByName(
                merged.join(found, "node", "left_anti"))
        ends = {c: merged.select(F.col("node").alias(c), F.col("parent").alias(f"{c}_root")) for c in ("a", "b")}
        rest = links.join(ends["a"], "a", "left").join(ends["b"], "b", "left")
        links = stored(rest.select(*turned(F.coalesce("a_root", "a"), F.coalesce("b_root", "b"))).filter("a <> b").distinct(), "links")
        if links.isEmpty():
            named = found.select("node", F.col("parent").alias("component"))
            return named.unionByName(named.select(F.col("component").alias("node"), "component").distinct())
