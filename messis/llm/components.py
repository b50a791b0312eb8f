"""Connected components of a graph too large for one machine, by alternating star contractions."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from messis.session import cut_lineage


def _large_star(edges: DataFrame) -> DataFrame:
    """Link each node's larger neighbours to the smallest node around it."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("root"))
    return both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("root").alias("b")).where("a > b").distinct()


def _small_star(edges: DataFrame) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of these."""
    least = edges.groupBy("a").agg(F.min("b").alias("root"))
    rest = edges.join(least, "a").where("b > root").select(F.col("b").alias("a"), F.col("root").alias("b"))
    return rest.unionByName(least.select("a", F.col("root").alias("b"))).distinct()


def _settled(edges: DataFrame) -> bool:
    """Whether every node links to one smaller node only, which itself links to none."""
    several = edges.groupBy("a").agg(F.count("*").alias("n")).where("n > 1").select("a")
    return several.unionByName(edges.join(edges.select(F.col("b").alias("a")).distinct(), "a", "left_semi").select("a")).isEmpty()


def connected_components(links: DataFrame, a: str, b: str) -> DataFrame:
    """Return (id, component) for every node that has a link; a component's name is its smallest id.

    ``links`` holds undirected links between long ids in columns ``a`` and ``b``; repeated links,
    links in both directions and links of a node with itself are allowed, and links with a null
    end are ignored. Minima are combined before the shuffle, so a node with very many links costs
    no single task more than its share, and every step is checkpointed.
    """
    edges = links.where(F.col(a) != F.col(b)).select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b")).distinct()
    edges = cut_lineage(edges)
    while not _settled(edges):
        edges = cut_lineage(_small_star(_large_star(edges)))
    roots = edges.select(F.col("b").alias("id")).distinct().select("id", F.col("id").alias("component"))
    return edges.select(F.col("a").alias("id"), F.col("b").alias("component")).unionByName(roots)
