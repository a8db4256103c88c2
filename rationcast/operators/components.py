"""Connected components by iterative graph contraction, using only joins and aggregations."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from rationcast.operators.joins import join_lookup
from rationcast.sources.workspace import store


def _normalize_edges(edges: DataFrame) -> DataFrame:
    ordered = edges.select(
        F.least("one", "other").alias("one"), F.greatest("one", "other").alias("other")
    )
    return store(ordered.filter(F.col("one") != F.col("other")).distinct(), "links")


def _select_parents(edges: DataFrame, iteration: int) -> DataFrame:
    """Map each node to the lowest-ranked node among itself and its neighbours.

    Even iterations rank by node ID, which contracts a star centred on its smallest node in one pass. Odd iterations
    use a new random order, which removes a constant fraction of any graph's nodes, giving O(log n) iterations.
    """

    def rank(node_col: str) -> Column:
        priority = F.xxhash64(node_col, F.lit(iteration)) if iteration % 2 else F.lit(0)
        return F.named_struct(F.lit("draw"), priority, F.lit("node"), node_col)

    min_rank = F.least(rank("one"), rank("other"))
    endpoints = edges.select(
        F.explode(F.array("one", "other")).alias("node"), min_rank.alias("lower")
    )
    return store(
        endpoints.groupBy("node").agg(F.min("lower")["node"].alias("component")),
        "parents",
    )


def _compose_component_mappings(later: DataFrame, earlier: DataFrame) -> DataFrame:
    joined = join_lookup(earlier, later.toDF("component", "onward"), ["component"])
    return joined.select("node", F.coalesce("onward", "component").alias("component"))


def connected_components(edges: DataFrame) -> DataFrame:
    """Return `node` and `component` for each node connected to another node in `edges` (`one`, `other`).

    A component's ID is the ID of one of its nodes. No task holds a full adjacency list or component in memory.
    """
    edges = _normalize_edges(edges)
    mappings = []
    while not mappings or not edges.isEmpty():
        mappings.append(_select_parents(edges, len(mappings)))
        for endpoint in ("one", "other"):
            edges = (
                edges.join(mappings[-1].toDF(endpoint, "parent"), endpoint)
                .drop(endpoint)
                .withColumnRenamed("parent", endpoint)
            )
        edges = _normalize_edges(edges)
    return reduce(_compose_component_mappings, reversed(mappings))
