"""Connected components using large-star/small-star (Kiveris et al., "Connected Components in MapReduce", 2014).

Every edge points from a node to a parent with a smaller id. Both steps preserve connectivity and redirect edges
towards each component's minimum node, so even a long chain converges to a star in a few iterations. Adjacency lists
are never collected: each node's minimum neighbour is computed by aggregation and joined back to the edges.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from planlabel.llm.frames import prepare_skew_join, materialize_and_clean_shuffle
from planlabel.sources.scratch import materialized


def _get_min_parents(edges: DataFrame) -> DataFrame:
    return prepare_skew_join(
        edges.groupBy("node").agg(F.min("parent").alias("smallest"))
    )


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    grandparents = _get_min_parents(edges).withColumnRenamed("node", "parent")
    return edges.join(grandparents, "parent", "left").select(
        "node", F.coalesce("smallest", "parent").alias("parent")
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the smallest of them."""
    source = F.when(F.col("parent") == F.col("smallest"), F.col("node")).otherwise(
        F.col("parent")
    )
    return edges.join(_get_min_parents(edges), "node").select(
        source.alias("node"), F.col("smallest").alias("parent")
    )


def _has_converged(edges: DataFrame) -> bool:
    """Check whether every component is a star: no node with a parent has any other edge."""
    nodes = edges.selectExpr(
        "stack(2, node, true, parent, false) AS (node, has_parent)"
    )
    return (
        nodes.groupBy("node")
        .agg(F.expr("any(has_parent) AND count(*) > 1 AS inner"))
        .filter("`inner`")
        .count()
        == 0
    )


@materialized
def connected_components(links: DataFrame) -> DataFrame:
    """Map each ``node`` in a two-column edge list to its ``component``, identified by its minimum node id.

    The minimum node of each component is omitted from the result. Edges are undirected and may contain duplicates.
    Self-loops and edges with a null endpoint are ignored.
    """
    id_cols = links.columns
    directed_edges = links.select(
        F.greatest(*id_cols).alias("node"), F.least(*id_cols).alias("parent")
    )
    edges = materialize_and_clean_shuffle(
        directed_edges.filter("node > parent").distinct()
    )
    while not _has_converged(edges):
        edges = materialize_and_clean_shuffle(
            _small_star(_large_star(edges).distinct()).distinct()
        )
    return edges.withColumnRenamed("parent", "component")
