"""Connected components of a graph given as a table of links.

Alternates two grouped minimums over the links until they form stars around
each component's smallest node: first every node offers its smallest
neighbour to its larger neighbours, then every node hands its smaller
neighbours to the smallest of them. A chain of n nodes needs about log2(n)
rounds. No round collects a node's neighbours: minimums are combined
map-side, and the join that returns them has one row per node on its other
side, so adaptive execution can split a node that holds a large share of all
links. Each round's links go to the shared checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tagloom.session import shared_dir


def _to_larger(links: DataFrame) -> DataFrame:
    both = links.unionByName(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
    low = both.groupBy("a").agg(F.min("b").alias("low")).select("a", F.least("a", "low").alias("low"))
    return (both.where(F.col("b") > F.col("a")).join(low, "a")
            .select(F.col("b").alias("a"), F.col("low").alias("b")).distinct())


def _to_smaller(links: DataFrame) -> DataFrame:
    low = links.groupBy("a").agg(F.min("b").alias("low"))
    handed = (links.join(low, "a").where(F.col("b") != F.col("low"))
              .select(F.col("b").alias("a"), F.col("low").alias("b")))
    return handed.unionByName(low.select("a", F.col("low").alias("b"))).distinct()


def component_roots(links: DataFrame) -> DataFrame:
    """(node, root) for every node with a link to another; root is the component's smallest node.

    ``links`` has two columns of one ordered type, in any direction, repeats
    and self-links allowed. Nodes without links are not in the result: they
    are their own root. Links with a null end are ignored.
    """
    shared_dir(links.sparkSession)
    a, b = links.columns
    links = (links.where(F.col(a) != F.col(b))
             .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct().checkpoint())
    state = None
    while True:
        # After a full round every link points from the larger node to the smaller.
        links = _to_smaller(_to_larger(links)).checkpoint()
        seen = links.agg(F.count(F.lit(1)), F.bit_xor(F.xxhash64("a", "b")), F.bit_xor(F.xxhash64("b", "a"))).first()
        if seen == state or seen[0] == 0:
            return links.select(F.col("a").alias("node"), F.col("b").alias("root"))
        state = seen
