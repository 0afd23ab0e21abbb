"""Connected components by alternating large and small stars.

Each round first links every node's larger neighbours to its smallest neighbour,
then does the same with its smaller neighbours. Every component shrinks to a star
around its smallest node, in a number of rounds that grows with the logarithm of
the graph and not with its diameter. The rounds go on until only such stars are left.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from pressline.runtime import checkpoint_root

# A node's links are joined to its smallest neighbour in so many parts, so that
# a node with very many links does not land in one task.
SALTS = 16


def _with_smallest(links: DataFrame, node: str, other: str) -> DataFrame:
    """Add ``low``, the smallest node that the one in column ``node`` links to, or null if it links to none.

    The repeated rows compress so well that Spark would take them for small and
    gather them in the driver for a broadcast; the hint keeps them in the tasks.
    """
    low = links.groupBy(F.col("v").alias("node")).agg(F.min("u").alias("low"))
    salted = low.withColumn("salt", F.explode(F.sequence(F.lit(0), F.lit(SALTS - 1))))
    keyed = links.withColumns({"node": F.col(node), "salt": F.pmod(F.hash(other), F.lit(SALTS))})
    return keyed.join(salted.hint("merge"), ["node", "salt"], "left").select("v", "u", "low")


def _large_star(links: DataFrame) -> DataFrame:
    """``links`` run from ``v`` to a smaller ``u``; so do the results, which may repeat."""
    return _with_smallest(links, "u", "v").select("v", F.coalesce("low", "u").alias("u"))


def _small_star(links: DataFrame) -> DataFrame:
    to_low = [F.struct(F.col(end).alias("v"), F.col("low").alias("u")) for end in ("v", "u")]
    return _with_smallest(links, "v", "u").select(F.inline(F.array(*to_low))).where("v != u").distinct()


def _all_stars(links: DataFrame) -> bool:
    """Whether every node has one link, to the smallest node of its component, or only links from larger nodes."""
    ends = links.select(F.col("v").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).unionByName(
        links.select(F.col("u").alias("node"), F.lit(0).alias("up"), F.lit(1).alias("down"))
    )
    roles = ends.groupBy("node").agg(F.sum("up").alias("up"), F.max("down").alias("down"))
    return roles.where("up + down > 1 and up > 0").count() == 0


def components(edges: DataFrame, a: str, b: str) -> DataFrame:
    """``(id, component)`` of every node that is not the smallest of its component.

    ``component`` is the smallest node reachable from ``id``. Nodes without a link
    to another node, and the smallest nodes themselves, are absent: their
    component is their own id. Null ends, repeats and self-links are ignored.
    """
    checkpoint_root(edges.sparkSession)
    links = edges.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("v"), F.least(a, b).alias("u"))
    links = links.distinct().checkpoint()
    while not _all_stars(links):
        links = _small_star(_large_star(links)).checkpoint()
    return links.select(F.col("v").alias("id"), F.col("u").alias("component"))


def connected_components(edges: DataFrame, left: str, right: str) -> tuple[DataFrame, DataFrame]:
    """Components of a two-sided graph: ``(right_labels, left_labels)``, each ``(id, label)``.

    ``label`` is the smallest right-side id of the node's component. ``edges``
    holds one row per edge ``(left, right)``; repeats are removed. A left node
    links all its right nodes to the smallest of them.
    """
    checkpoint_root(edges.sparkSession)
    e = edges.select(F.col(left).alias("l"), F.col(right).alias("r")).distinct().checkpoint()
    smallest = e.groupBy("l").agg(F.min("r").alias("low"))
    found = components(e.join(smallest, "l"), "r", "low")
    right_labels = (
        e.select(F.col("r").alias("id"))
        .distinct()
        .join(found, "id", "left")
        .select("id", F.coalesce("component", "id").alias("label"))
    )
    left_labels = smallest.join(right_labels, smallest["low"] == right_labels["id"]).select(
        F.col("l").alias("id"), "label"
    )
    return right_labels, left_labels
