"""Connected groups of the current peer graph.

Vertices are reporters and the peers they list; an undirected edge joins a
reporter and a peer it reports as connected. Groups are found by alternating
two star operations (Kiveris et al., "Connected Components in MapReduce and
Beyond"): every vertex points its larger neighbours, then its smaller ones, to
the smallest vertex it knows. Paths shrink by a factor each time, so long
chains settle in a number of rounds that grows with the logarithm of their
length. Each round is grouped minima and joins over the edges; nothing gathers
on the driver but one count, and ``checkpoint`` cuts the lineage.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fleetlens.operators.reputation import expand_entries, latest_snapshots
from fleetlens.session import shared_dir


def _large_star(edges: DataFrame) -> DataFrame:
    """Point every vertex's larger neighbours to the smallest vertex among itself and its neighbours."""
    both = edges.union(edges.select(F.col("dst").alias("src"), F.col("src").alias("dst")))
    least = both.groupBy("src").agg(F.min("dst").alias("low")).select("src", F.least("src", "low").alias("low"))
    return (
        both.filter(F.col("dst") > F.col("src")).join(least, "src")
        .select(F.col("dst").alias("src"), F.col("low").alias("dst")).distinct()
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Point every vertex and its smaller neighbours to the smallest of them; edges run from larger to smaller."""
    least = edges.groupBy("src").agg(F.min("dst").alias("low"))
    moved = edges.join(least, "src").filter(F.col("dst") != F.col("low")).select(F.col("dst").alias("src"), F.col("low").alias("dst"))
    return moved.union(least.select("src", F.col("low").alias("dst"))).distinct()


def connected_components(vertices: DataFrame, edges: DataFrame) -> DataFrame:
    """Label every vertex with the smallest vertex id reachable from it.

    ``vertices(id)``; ``edges(src, dst)`` are treated as undirected, loops and
    edges with a null end are ignored. Returns ``(id, component)`` with one row
    per distinct id; a vertex without edges is its own component.
    """
    shared_dir(vertices.sparkSession)
    stars = (
        edges.filter(F.col("src") != F.col("dst"))
        .select(F.greatest("src", "dst").alias("src"), F.least("src", "dst").alias("dst"))
        .distinct().checkpoint()
    )
    state = None
    while True:
        # Settled stars stay as they are, so an unchanged edge set (by count and order-free hash) ends the loop.
        seen = stars.agg(F.count(F.lit(1)), F.sum(F.xxhash64("src", "dst").cast("decimal(38,0)"))).first()
        if seen == state or seen[0] == 0:
            break
        state = seen
        stars = _small_star(_large_star(stars)).checkpoint()
    return (
        vertices.select("id").distinct().join(stars.withColumnRenamed("src", "id"), "id", "left")
        .select("id", F.coalesce("dst", "id").alias("component"))
    )


def peer_network_components(logs: DataFrame, connections: DataFrame, now, max_age_s: float = 60) -> DataFrame:
    """Partition the current peer graph into connected groups.

    Uses each identified reporter's newest snapshot within the look-back.
    Returns ``(peer_id, component, size)``; a vertex without connected edges
    is alone with size 1.
    """
    latest = latest_snapshots(logs, connections, now, max_age_s).filter(F.col("reporting_peer").isNotNull())
    entries = expand_entries(latest).select("reporting_peer", "remote_peer", "connected")
    vertices = (
        latest.select(F.col("reporting_peer").alias("id"))
        .union(entries.select(F.col("remote_peer").alias("id")))
        .distinct()
    )
    edges = entries.filter(F.col("connected")).select(
        F.col("reporting_peer").alias("src"), F.col("remote_peer").alias("dst")
    )
    labels = connected_components(vertices, edges)
    sizes = labels.groupBy("component").agg(F.count(F.lit(1)).alias("size"))
    return labels.join(sizes, "component").select(F.col("id").alias("peer_id"), "component", "size")
