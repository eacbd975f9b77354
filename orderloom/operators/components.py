"""Connected components by randomised contraction (Bögeholz, Brand and Todor, 2020)."""

from functools import reduce

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from orderloom.operators.skew import fits_in_memory, lookup
from orderloom.workspace import Workspace, materialize


def connected_components(input_edges: DataFrame) -> DataFrame:
    """Label each `node` in the two-column `input_edges` with its connected `component`.

    Each iteration merges every node into the neighbour with the smallest hash, unless its
    own hash is smaller. The graph shrinks by a constant factor on average, so even a long
    chain converges in a logarithmic number of progressively cheaper iterations.
    """
    with Workspace(input_edges.sparkSession) as workspace:
        edges = workspace.materialize(input_edges.toDF("a", "b"))
        merges = []
        while not merges or not edges.isEmpty():
            merges.append(workspace.materialize(_select_leaders(edges)))
            edges = workspace.materialize(_contract_edges(edges, merges[-1]))
        # Propagate labels from the last iteration back to the first. Mappings small enough to
        # broadcast are chained in one pass; each large one is joined to their result once.
        pending = []
        for merge in reversed(merges[1:]):
            pending = (
                [merge, *pending]
                if fits_in_memory(merge)
                else [
                    workspace.materialize(reduce(_relabel_components, pending, merge))
                ]
            )
        return materialize(reduce(_relabel_components, pending, merges[0]))


def _relabel_components(labels: DataFrame, merge: DataFrame) -> DataFrame:
    joined = lookup(labels, merge.toDF("component", "merged_into"), ["component"])
    return joined.select(
        "node", F.coalesce("merged_into", "component").alias("component")
    )


def _select_leaders(edges: DataFrame) -> DataFrame:
    def rank(endpoint: str) -> Column:
        return F.struct(
            F.xxhash64(endpoint).alias("rank"), F.col(endpoint).alias("node")
        )

    candidates = edges.select(
        F.explode(F.array("a", "b")).alias("node"),
        F.least(rank("a"), rank("b")).alias("offer"),
    )
    return candidates.groupBy("node").agg(F.min("offer")["node"].alias("component"))


def _contract_edges(edges: DataFrame, leaders: DataFrame) -> DataFrame:
    for endpoint in ("a", "b"):
        edges = lookup(
            edges, leaders.toDF(endpoint, f"new_{endpoint}"), [endpoint], "inner"
        )
    cross_edges = edges.where(F.col("new_a") != F.col("new_b"))
    return cross_edges.select(
        F.least("new_a", "new_b").alias("a"), F.greatest("new_a", "new_b").alias("b")
    ).distinct()
