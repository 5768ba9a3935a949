"""Connected components of a graph given as a table of links."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from shopstream.llm.shared import computed_once


def connected_components(links: DataFrame) -> DataFrame:
    """Give every linked node the smallest node it can reach.

    ``links`` has two bigint columns ``a`` and ``b``; the result has one row
    ``(node, root)`` for each node other than the roots themselves.  Links of a
    node with itself and links with NULL are ignored; no links give no rows.

    Two kinds of step alternate until nothing changes: each node hangs its
    larger neighbours under its smallest neighbour, then each node hangs its
    parents and itself under its smallest parent.  The table never grows beyond
    the number of links, and a node with very many neighbours is only ever
    aggregated (combined before the shuffle) or joined (split when skewed).
    """
    tree = computed_once(
        links.where(F.col("a") != F.col("b"))
        .select(F.greatest("a", "b").alias("node"), F.least("a", "b").alias("root"))
        .distinct()
    )
    state = _state(tree)
    while True:
        both = tree.union(tree.select("root", "node")).toDF("node", "other")
        least = both.groupBy("node").agg(F.min("other").alias("least"))
        hung = (
            both.where("other > node")
            .join(least, "node")
            .select(F.col("other").alias("node"), F.least("node", "least").alias("root"))
            .distinct()
        )
        least = hung.groupBy("node").agg(F.min("root").alias("least"))
        parents = hung.join(least, "node").select(F.col("root").alias("node"), F.col("least").alias("root"))
        tree = computed_once(parents.where("node != root").union(least).distinct())
        before, state = state, _state(tree)
        if state == before:
            return tree


def _state(tree: DataFrame) -> tuple:
    """Row count and an order-free hash, to see whether a step changed anything."""
    return tuple(tree.agg(F.count("*"), F.expr("bit_xor(xxhash64(node, root))")).first())
