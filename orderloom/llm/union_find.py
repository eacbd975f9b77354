"""Connected components of linked documents, computed by per-partition union-find and a merge of the forests."""

import math
from collections.abc import Iterable, Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from orderloom.operators.components import connected_components
from orderloom.operators.skew import lookup
from orderloom.workspace import Workspace

_FOREST_SCHEMA = pa.schema({"doc_id": pa.int64(), "root": pa.int64()})


def find_connected_components(
    edges: DataFrame, workspace: Workspace, links_per_task: int = 500_000
) -> DataFrame:
    """Map each `doc_id` in the materialized two-column `edges` to its `root`, the smallest id in its component.

    Each task reduces about `links_per_task` edges to a union-find forest. A document in several
    forests connects their roots, and only those connections go through distributed contraction.
    """
    num_tasks = max(1, math.ceil(edges.count() / links_per_task))
    forests = workspace.materialize(
        edges.repartition(num_tasks).mapInArrow(
            _build_forest, "doc_id bigint, root bigint"
        )
    )
    if num_tasks == 1:
        return forests
    min_local_roots = workspace.materialize(
        forests.groupBy("doc_id").agg(F.min("root").alias("node"))
    )
    components = connected_components(
        forests.join(min_local_roots, "doc_id").select("root", "node").distinct()
    )
    global_roots = lookup(
        components,
        components.groupBy("component").agg(F.min("node").alias("root")),
        ["component"],
    )
    return workspace.materialize(
        lookup(min_local_roots, global_roots, ["node"]).select("doc_id", "root")
    )


def _build_forest(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[parent]
        return node

    for batch in batches:
        for src, dst in zip(batch[0].to_pylist(), batch[1].to_pylist()):
            min_root, max_root = sorted((find(src), find(dst)))
            parents[max_root] = min_root
    yield pa.record_batch(
        [list(parents), list(map(find, parents))], schema=_FOREST_SCHEMA
    )
