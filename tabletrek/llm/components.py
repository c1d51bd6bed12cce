"""Connected components of a graph too large for one machine."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tabletrek.llm.session import cut


def component_labels(links: DataFrame) -> DataFrame:
    """Least node of the component of every linked node.

    ``links`` has columns ``a`` and ``b`` of one comparable type; returns
    ``node`` and ``component``. Links to oneself and repeated links do no harm.

    Each pass points every node's larger neighbours, then its smaller ones, at
    the least node around it. That keeps components whole and turns each into a
    star around its least node in a number of passes that grows with the
    logarithm of its size. Every pass is written to the shared folder.
    """
    links = cut(links.select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).filter("a > b").distinct())
    while not _all_stars(links):
        both = links.union(links.select("b", "a"))
        least = both.groupBy(F.col("a").alias("node")).agg(F.least(F.min("b"), F.col("node")).alias("least"))
        outward = both.join(least, both.a == least.node).filter("b > a").select(F.col("b").alias("a"), F.col("least").alias("b")).distinct()
        least = outward.groupBy(F.col("a").alias("node")).agg(F.min("b").alias("least"))
        inward = outward.join(least, outward.a == least.node).select(F.col("b").alias("a"), F.col("least").alias("b")).filter("a > b")
        links = cut(inward.union(least.select("node", "least")).distinct())
    roots = links.select(F.col("b").alias("node"), F.col("b").alias("component")).distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("component")).union(roots)


def _all_stars(links: DataFrame) -> bool:
    """Whether every node has either one lesser neighbour and no greater one, or only greater ones."""
    ends = links.select(F.col("a").alias("node"), F.lit(1).alias("up"), F.lit(0).alias("down")).union(links.select("b", F.lit(0), F.lit(1)))
    return ends.groupBy("node").agg(F.sum("up").alias("up"), F.sum("down").alias("down")).filter("up > 1 or up = 1 and down > 0").isEmpty()
