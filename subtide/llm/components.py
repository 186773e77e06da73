"""Distributed connected components using union-find, for graphs too large for one machine."""

import math
from collections.abc import Iterator

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import least, lit, xxhash64

from subtide.functions.columns import alias_exprs, with_columns
from subtide.operators.lookups import broadcast_if_small
from subtide.sources.scratch import materialize

EDGES_PER_TASK = 500_000


def connected_components(
    edges: DataFrame, edges_per_task: int = EDGES_PER_TASK, min_tasks: int = 1
) -> DataFrame:
    """Return a materialized (node, component) table for all nodes in ``edges`` (a, b).

    Each component is identified by its smallest node id.

    Each task runs union-find on a bounded partition of the edges. If a node has different roots in
    different partitions, those roots are connected, forming a smaller graph that is solved
    recursively. Edges are range-partitioned by node hash, which co-locates most of a node's edges
    while letting a high-degree node span as many partitions as it needs.
    """
    edges = materialize(edges.select("a", "b"), "links")
    num_edges = edges.count()
    num_partitions = max(min_tasks, math.ceil(num_edges / edges_per_task))
    if num_partitions == 1:
        return _build_spanning_forest(edges.coalesce(1))
    # Seed the hash with the edge count so that each recursion level is partitioned differently.
    min_node_hash = least(xxhash64(lit(num_edges), "a"), xxhash64(lit(num_edges), "b"))
    roots = (
        _build_spanning_forest(
            edges.repartitionByRange(num_partitions, min_node_hash, "a", "b")
        )
        .groupBy("node")
        .agg(*alias_exprs(component="min(component)", roots="collect_set(component)"))
    )
    root_edges = (
        roots.selectExpr("component AS a", "explode(roots) AS b")
        .filter("a != b")
        .distinct()
    )
    root_components = connected_components(root_edges, edges_per_task)
    return materialize(
        relabel_components(roots.drop("roots"), root_components), "components"
    )


def relabel_components(df: DataFrame, components: DataFrame) -> DataFrame:
    """Remap ``component`` through a (node, component) table, leaving unmatched values unchanged."""
    mapping = broadcast_if_small(components).toDF("component", "_merged")
    joined = df.join(mapping, "component", "left")
    return with_columns(joined, component="coalesce(_merged, component)").select(
        df.columns
    )


def _build_spanning_forest(edges: DataFrame) -> DataFrame:
    return materialize(
        edges.mapInArrow(_union_find, "node bigint, component bigint"), "forest"
    )


def _union_find(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    parents: dict[int, int] = {}

    def find_root(node: int) -> int:
        while (parent := parents.setdefault(node, node)) != node:
            parents[node] = parents[parent]
            node = parents[node]
        return node

    for batch in batches:
        for a, b in zip(batch["a"].to_numpy().tolist(), batch["b"].to_numpy().tolist()):
            min_root, max_root = sorted((find_root(a), find_root(b)))
            parents[max_root] = min_root
    columns = {
        "node": list(parents),
        "component": [find_root(node) for node in parents],
    }
    yield pa.record_batch(
        {name: pa.array(ids, pa.int64()) for name, ids in columns.items()}
    )
