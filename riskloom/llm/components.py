"""Connected components via iterative joins (after Liu and Tarjan, "Simple Concurrent Labeling Algorithms", 2019)."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import coalesce, col, greatest, least, lit

from riskloom.operators.joins import Lookup
from riskloom.runtime import store


def connected_components(edges: DataFrame) -> DataFrame:
    """Return each ``node`` with its ``root``, the smallest node in its connected component.

    ``edges`` must have two non-null columns. Root nodes are omitted from the result. In each iteration, every node
    takes its smallest neighbour as its parent and both endpoints of every edge are relinked to their parents, which
    halves long paths. The algorithm converges when each node has a single edge, to its root. Parents are computed by
    aggregation and joined with hot keys split, so no task has to collect an entire component.
    """
    pairs = edges.toDF("a", "b").withColumn("moved", lit(True))
    any_moved = F.max("moved").alias("moved")
    while True:
        grouped_edges = pairs.filter("a != b").groupBy(
            greatest("a", "b").alias("node"), least("a", "b").alias("root")
        )
        edges = store(grouped_edges.agg(any_moved))
        if not edges.filter("moved").count():
            return edges.drop("moved")
        pairs = _relink_to_parents(edges.drop("moved"))


def _relink_to_parents(edges: DataFrame) -> DataFrame:
    """Redirect each node-to-parent edge to the grandparent, and relink all other edges to their endpoints' parents."""
    parents = Lookup(
        edges.groupBy(col("node").alias("end")).agg(F.min("root").alias("parent")),
        ["end"],
    )
    for endpoint in ("node", "root"):
        joined = parents.join(edges.withColumn("end", col(endpoint)))
        edges = joined.select(
            *edges.columns, coalesce("parent", endpoint).alias(f"{endpoint}_parent")
        )
    return edges.selectExpr(
        "if(root = node_parent, node, node_parent) AS a",
        "root_parent AS b",
        "root != node_parent OR root != root_parent AS moved",
    )
