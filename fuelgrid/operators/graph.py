"""Connected components by alternating star steps.

The edges are rewired until each component is a star around its smallest member. A large-star
step links every larger neighbour of a node to the smallest one around it; a small-star step does
the same for the smaller neighbours. Distances shrink by a constant factor per round, so a chain of
n links takes about log n rounds; they run until nothing changes. Minimums are taken by grouped
aggregates that combine map-side, and no pairs of neighbours are formed, so a node or key that a
large share of all rows refers to is no bottleneck. Each round is checkpointed to the session's
checkpoint folder.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from fuelgrid.sources.store import set_checkpoint_dir


def _to_smallest(edges: DataFrame) -> DataFrame:
    """Links each `b` and its `a` to the smallest of a's neighbourhood; `edges` holds (a, b)."""
    smallest = edges.groupBy("a").agg(F.min("b").alias("m")).select("a", F.least("a", "m").alias("m"))
    return edges.join(smallest, "a")


def star_labels(edges: DataFrame, a: str, b: str) -> DataFrame:
    """(node, label) for every node of the edge list, the label being its component's smallest node.

    Nodes may be of any orderable type. Edges with a null end and loops are ignored; a node that has
    no other edge gets no row.
    """
    set_checkpoint_dir(edges.sparkSession)
    links = (
        edges.where(F.col(a) != F.col(b))
        .select(F.greatest(a, b).alias("a"), F.least(a, b).alias("b"))
        .distinct()
        .checkpoint()
    )
    before = None
    while True:
        both = links.unionAll(links.select(F.col("b").alias("a"), F.col("a").alias("b")))
        large = _to_smallest(both).where("b > a").select(F.col("b").alias("a"), F.col("m").alias("b")).distinct()
        small = _to_smallest(large)
        links = (
            small.select(F.explode(F.array("a", "b")).alias("a"), F.col("m").alias("b"))
            .where("a != b")
            .distinct()
            .checkpoint()
        )
        now = links.agg(F.count("*"), F.sum(F.xxhash64("a", "b").cast("decimal(38,0)"))).first()
        if now == before:
            break
        before = now
    roots = links.select("b").distinct()
    return links.select(F.col("a").alias("node"), F.col("b").alias("label")).unionAll(
        roots.select(F.col("b").alias("node"), F.col("b").alias("label"))
    )


def connected_components(nodes: DataFrame, edges: DataFrame, node: str, key: str) -> DataFrame:
    """Labels every node with the smallest node identity of its component.

    ``nodes`` has one row per node with an orderable ``node`` column; ``edges`` holds
    (``node``, ``key``) pairs, and nodes that share a key are linked. Returns (``node``, ``label``).
    """
    links = edges.where(F.col(key).isNotNull()).select(node, key)
    smallest = links.groupBy(key).agg(F.min(node).alias("smallest"))
    labels = star_labels(links.join(smallest, key), node, "smallest").withColumnRenamed("node", node)
    return nodes.join(labels, node, "left").select(node, F.coalesce("label", node).alias("label"))
