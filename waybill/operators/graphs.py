"""Connected components and shortest paths, implemented with iterative joins.

Each iteration is materialized to shared storage, which truncates the query plan and lets a job
survive executor loss without restarting. Both algorithms run to convergence, with no iteration cap.
"""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import col, count, greatest, least, lit, when

from waybill.operators.groups import lookup_join, with_group_totals
from waybill.workspace import materialize


def to_undirected_edges(pairs: DataFrame, src: str, dst: str) -> DataFrame:
    """Return distinct edges without self-loops, oriented so that ``node`` > ``neighbour``."""
    return (
        pairs.filter(col(src) != col(dst))
        .select(greatest(src, dst).alias("node"), least(src, dst).alias("neighbour"))
        .distinct()
    )


def symmetrize_edges(edges: DataFrame) -> DataFrame:
    """Return each edge in both directions."""
    return edges.union(edges.select("neighbour", "node"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Label each ``node`` with its ``component``, identified by the component's smallest node.

    Expects edges from :func:`to_undirected_edges`. Alternates the large-star and small-star steps
    of Kiveris et al., "Connected Components in MapReduce and Beyond" (2014). Even a long chain
    converges in about log n iterations, and the edge count never grows. A node's edges are never
    collected in a single task, so high-degree nodes do not cause skew.
    """
    while not _is_star_forest(edges):
        edges = materialize(_small_star(_large_star(edges)))
    roots = edges.select("neighbour", "neighbour").distinct()
    return edges.union(roots).withColumnRenamed("neighbour", "component")


def _with_min_neighbour(edges: DataFrame) -> DataFrame:
    return with_group_totals(edges, ["node"], ["neighbour"], least=(F.min, "neighbour"))


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    return (
        _with_min_neighbour(symmetrize_edges(edges))
        .filter(col("neighbour") > col("node"))
        .select(
            col("neighbour").alias("node"), least("node", "least").alias("neighbour")
        )
    )


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to its minimum neighbour."""
    neighbour = col("neighbour")
    new_node = when(neighbour == col("least"), col("node")).otherwise(neighbour)
    return (
        _with_min_neighbour(edges)
        .select(new_node.alias("node"), col("least").alias("neighbour"))
        .distinct()
    )


def _is_star_forest(edges: DataFrame) -> bool:
    """Check whether every node either is smaller than all its neighbours or has degree 1."""
    nodes = symmetrize_edges(edges).groupBy("node")
    degrees = nodes.agg(count("*").alias("degree"), F.min("neighbour").alias("least"))
    return degrees.filter((col("degree") > 1) & (col("least") < col("node"))).isEmpty()


def shortest_paths(edges: DataFrame) -> DataFrame:
    """Return the minimum ``cost``, and the fewest ``hops`` at that cost, per origin and target.

    ``edges`` must have one row per ``origin`` and ``target``, no self-loops and no negative
    ``cost``. Runs Bellman-Ford from all origins at once. Only paths that improved in the previous
    iteration are materialized and extended by one edge, which avoids a self-join of the paths.
    """
    edges = materialize(edges.select("origin", "target", "cost"))
    edge_count = edges.count()
    next_edges = edges.toDF("target", "next_target", "next_cost")

    hops = 1
    paths = frontier = edges.withColumn("hops", lit(hops))
    while not frontier.isEmpty():
        hops += 1
        candidates = (
            lookup_join(
                frontier, next_edges, ["target"], ["origin"], "inner", edge_count
            )
            .filter(col("origin") != col("next_target"))
            .select(
                "origin",
                col("next_target").alias("target"),
                (col("cost") + col("next_cost")).alias("new_cost"),
            )
        )
        frontier = materialize(
            paths.unionByName(candidates, allowMissingColumns=True)
            .groupBy("origin", "target")
            .agg(F.min("cost").alias("known"), F.min("new_cost").alias("cost"))
            .filter(col("known").isNull() | (col("cost") < col("known")))
            .select("origin", "target", "cost", lit(hops).alias("hops"))
        )
        paths = paths.union(frontier)
    # A pair only reappears at a lower cost, so its row with the most hops is also its cheapest.
    aggregates = F.min("cost").alias("cost"), F.max("hops").alias("hops")
    return paths.groupBy("origin", "target").agg(*aggregates)
