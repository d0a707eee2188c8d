"""Connected components of a graph too large for one machine.

Alternates the large-star and small-star steps of Kiveris et al. (Connected
Components in MapReduce and Beyond, 2014): each step links nodes to the
smallest neighbour seen, until every component is a star around its smallest
node.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from geoweather.llm.tables import Workspace


def connected_components(edges: DataFrame, workspace: Workspace, name: str = "components") -> DataFrame:
    """(node, root) for every node of ``edges`` (a, b); roots name themselves.

    The root is the smallest node of the component.  Null ends and loops are
    ignored; no edges give no rows.  The smallest neighbours are saved before
    they are joined back, so that a node with very many links can be split.
    """
    stars = edges.where("a != b").select(F.greatest("a", "b").alias("a"), F.least("a", "b").alias("b")).distinct()
    stars = workspace.save(stars, f"{name}-edges")
    seen, step = _fingerprint(stars), 0
    while seen[0]:
        stars = _small_star(_large_star(stars, workspace, f"{name}-{step}-large"), workspace, f"{name}-{step}-small")
        now = _fingerprint(stars)
        if now == seen:
            break
        seen, step = now, step + 1
    roots = stars.select(F.col("b").alias("node"), F.col("b").alias("root")).distinct()
    return stars.select(F.col("a").alias("node"), F.col("b").alias("root")).unionByName(roots)


def _fingerprint(edges: DataFrame) -> tuple:
    """Row count and a sum of hashes: equal for two steps only if nothing changed."""
    return tuple(edges.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first())


def _large_star(edges: DataFrame, workspace: Workspace, name: str) -> DataFrame:
    """Link each node's larger neighbours to the smallest of itself and its neighbours."""
    both = edges.unionByName(edges.select(F.col("b").alias("a"), F.col("a").alias("b")))
    least = both.groupBy("a").agg(F.least("a", F.min("b")).alias("m"))
    least = workspace.save(least, f"{name}-least")
    linked = both.where("b > a").join(least, "a").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return workspace.save(linked.distinct(), name)


def _small_star(edges: DataFrame, workspace: Workspace, name: str) -> DataFrame:
    """Link each node and its smaller neighbours to the smallest of them."""
    least = workspace.save(edges.groupBy("a").agg(F.min("b").alias("m")), f"{name}-least")
    moved = edges.join(least, "a").where("b != m").select(F.col("b").alias("a"), F.col("m").alias("b"))
    return workspace.save(moved.unionByName(least.select("a", F.col("m").alias("b"))).distinct(), name)
