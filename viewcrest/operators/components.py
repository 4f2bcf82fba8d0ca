"""Connected components using alternating large-star and small-star operations.

The number of iterations grows with the logarithm of the graph size rather than with its diameter
(Kiveris et al., "Connected Components in MapReduce and Beyond", SoCC 2014).
"""

from itertools import cycle

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import array, bool_or, col, count, explode, greatest, least

from viewcrest.operators.joins import join_lookup
from viewcrest.storage import materialize, workspace


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Return each connected `node` with its `root`, the minimum node in its component.

    `input_edges` has two columns of any orderable type. Each iteration is checkpointed to shared
    storage, which truncates the lineage and limits recomputation after executor loss to one step.
    """
    with workspace(input_edges.sparkSession, "components") as checkpoint:
        edges = checkpoint(_orient_edges(input_edges), "edges")
        star_operations = cycle([_large_star, _small_star])
        while not _is_star_forest(edges):
            edges = checkpoint(_orient_edges(next(star_operations)(edges)), "edges")
        roots = edges.select("low", "low").distinct()
        return materialize(edges.union(roots).toDF("node", "root"), "components")


def _orient_edges(input_edges: DataFrame) -> DataFrame:
    """Drop self-loops, direct each edge from its `high` to its `low` node, and deduplicate."""
    endpoints = input_edges.toDF("one", "other").filter(col("one") != col("other"))
    edges = endpoints.select(greatest("one", "other"), least("one", "other")).toDF(
        "high", "low"
    )
    return edges.distinct()


def _symmetrize_edges(edges: DataFrame) -> DataFrame:
    return edges.union(edges.select("low", "high")).toDF("node", "neighbour")


def _with_min_neighbour(directed_edges: DataFrame) -> DataFrame:
    min_neighbours = directed_edges.groupBy("node").agg(
        F.min("neighbour").alias("least")
    )
    return join_lookup(directed_edges, min_neighbours, ["node"], "inner")


def _large_star(edges: DataFrame) -> DataFrame:
    """Connect each node's larger neighbours to the minimum of the node and its neighbours."""
    larger_neighbours = _with_min_neighbour(_symmetrize_edges(edges)).filter(
        col("neighbour") > col("node")
    )
    return larger_neighbours.select("neighbour", least("node", "least"))


def _small_star(edges: DataFrame) -> DataFrame:
    """Connect each node and its smaller neighbours to the minimum among them."""
    smaller_neighbours = _with_min_neighbour(edges.toDF("node", "neighbour"))
    return smaller_neighbours.select(explode(array("node", "neighbour")), "least")


def _is_star_forest(edges: DataFrame) -> bool:
    """Return whether every node with a smaller neighbour has exactly one neighbour."""
    grouped_by_node = _symmetrize_edges(edges).groupBy("node")
    violates_star = bool_or(col("neighbour") < col("node")) & (count("*") > 1)
    return (
        grouped_by_node.agg(violates_star.alias("tangled")).filter("tangled").isEmpty()
    )
