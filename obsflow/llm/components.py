"""Connected components of a graph that is larger than any one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from obsflow.llm.storage import saved


def _star(links: DataFrame) -> DataFrame:
    """Link every neighbour of a node, and the node itself, to the smallest of them."""
    lowest = links.groupBy("node").agg(F.least(F.min("other"), F.first("node")).alias("low"))
    return links.join(lowest, "node")


def _large_star(links: DataFrame) -> DataFrame:
    both = links.union(links.select(F.col("other").alias("node"), F.col("node").alias("other")))
    return _star(both).filter("other > node").select(F.col("other").alias("node"), F.col("low").alias("other"))


def _small_star(links: DataFrame) -> DataFrame:
    down = links.select(F.greatest("node", "other").alias("node"), F.least("node", "other").alias("other"))
    stars = _star(down)
    ends = stars.select(F.col("other").alias("node"), F.col("low").alias("other"))
    return ends.union(stars.select("node", F.col("low").alias("other"))).filter("node != other").distinct()


def connected_components(links: DataFrame) -> DataFrame:
    """The smallest node reachable from every linked node, as ``node, component``.

    ``links`` holds pairs of numbers, ``node`` and ``other``, in any order and repeated or
    not; pairs with a NULL are ignored, and a node linked to none but itself gets no row.
    Nodes are hooked to the smallest neighbour from both sides in turn, until each hangs
    on the smallest of its component.  The number of rounds grows with the logarithm of
    the longest path; each is written out, so a lost executor costs one round at most.
    """
    links = links.select("node", "other").filter("node != other")
    state = None
    while True:
        links = saved(_small_star(_large_star(links)), "components")
        now = links.agg(F.count("*"), F.bit_xor(F.xxhash64("node", "other"))).first()
        if now == state:
            return links.select("node", F.col("other").alias("component"))
        state = now
