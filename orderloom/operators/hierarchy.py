"""Subtree aggregation for hierarchies of any depth, including those with cycles."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.skew import lookup
from orderloom.workspace import Workspace


def subtree_totals(
    nodes: DataFrame, key: str, parent_key: str, measures: Sequence[str]
) -> DataFrame:
    """Return each node's `measures`, plus `total_<measure>` summed over the node and its descendants.

    Uses pointer jumping: each iteration adds a node's total to the ancestor it points to, then
    doubles the pointer distance. The state stays at one row per node, with no transitive closure,
    and the number of iterations is logarithmic in the depth. A path ends at an unknown parent.
    """
    total_columns = {name: f"total_{name}" for name in measures}
    workspace = Workspace(nodes.sparkSession)
    initial_columns = {
        "ancestor": F.col(parent_key),
        "lowest": F.col(key),
        "reached": F.lit(True),
    }
    state = workspace.materialize(
        nodes.withColumns(
            initial_columns
            | {total: F.col(name) for name, total in total_columns.items()}
        )
    )
    while True:
        state = workspace.materialize(
            _pointer_jump(state, key, measures, list(total_columns.values()))
        )
        if state.where("unsettled").isEmpty():
            break

    # Nodes still marked `reached` are on a cycle. Any node that leads into a cycle counts toward all its members.
    cycle_totals = state.groupBy("loop").agg(
        *(F.sum(name).alias(f"loop_{name}") for name in measures)
    )
    final_totals = (
        F.when(F.col("reached"), F.col(f"loop_{name}")).otherwise(F.col(total))
        for name, total in total_columns.items()
    )
    return (
        lookup(state, cycle_totals, ["loop"])
        .select(key, *measures, *final_totals)
        .toDF(key, *measures, *total_columns.values())
    )


def _pointer_jump(
    state: DataFrame, key: str, measures: Sequence[str], total_columns: Sequence[str]
) -> DataFrame:
    """Run one pointer-jumping step. `lowest`, the minimum key on the path to `ancestor`, converges to the cycle id."""
    descendant_totals = state.groupBy(F.col("ancestor").alias(key)).agg(
        F.struct(*(F.sum(t).alias(t) for t in total_columns)).alias("up")
    )
    next_pointers = state.select(
        F.col(key).alias("ancestor"),
        F.col("ancestor").alias("next"),
        F.col("lowest").alias("loop"),
    )
    is_reached = F.col("up").isNotNull()
    min_key = F.least("lowest", "loop")
    return (
        lookup(state.drop("loop"), next_pointers, ["ancestor"])
        .join(descendant_totals, key, "left")
        .select(
            key,
            *measures,
            *(
                (F.col(total) + F.coalesce(F.col("up")[total], F.lit(0))).alias(total)
                for total in total_columns
            ),
            F.col("next").alias("ancestor"),
            min_key.alias("lowest"),
            is_reached.alias("reached"),
            "loop",
            (
                (is_reached != F.col("reached"))
                | (is_reached & (min_key != F.col("lowest")))
            ).alias("unsettled"),
        )
    )
