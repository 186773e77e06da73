"""Block-level kernels for building and searching the nearest-neighbour graph.

A *neighbour list* is a row (id, vector, nodes, scores, fresh) holding a vector's best known nodes
in descending score order. ``fresh`` flags the nodes added in the last iteration. Both a node's
neighbours and a query's beam use this schema.
A *candidate* is a record (id, node, score) proposed for the list ``id``.
"""

from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame, GroupedData
from pyspark.sql.functions import expr

from subtide.llm.packing import to_list_array, parent_row_indices, pack, unpack
from subtide.llm.words import run_starts

NEIGHBOUR_LISTS_SCHEMA = "id bigint, vector array<float>, nodes array<bigint>, scores array<float>, fresh array<boolean>"
CANDIDATES_SCHEMA = (
    "block bigint, id array<bigint>, node array<bigint>, score array<float>"
)
REQUESTS_SCHEMA = (
    "block bigint, id bigint, vector array<float>, floor float, nodes array<bigint>"
)

_PRIME, _MULTIPLIER = 2_147_483_647, 1_327_217_885
_NEIGHBOURHOODS_PER_BATCH = 128


@dataclass(frozen=True)
class BlockPartitioner:
    """Hash-partitions ids evenly into ``count`` blocks, identically in Spark SQL and NumPy."""

    count: int

    def sql(self, column: str) -> str:
        return f"pmod({column}, {_PRIME}) * {_MULTIPLIER} % {_PRIME} * {self.count} div {_PRIME}"

    def of(self, ids: np.ndarray) -> np.ndarray:
        return ids % _PRIME * _MULTIPLIER % _PRIME * self.count // _PRIME

    def group(self, df: DataFrame) -> GroupedData:
        return df.withColumn("block", expr(self.sql("id"))).groupBy("block")

    def offers(
        self, ids: np.ndarray, nodes: np.ndarray, scores: np.ndarray
    ) -> pa.Table:
        return pa.table(pack(self.of(ids), id=ids, node=nodes, score=scores))


def admission_threshold(max_length: int) -> str:
    """Return SQL for ``floor``, the score to beat to enter a list of up to ``max_length`` nodes."""
    return f"coalesce(get(scores, {max_length - 1:d}), float('-inf')) AS floor"


def init_neighbour_lists(vectors: DataFrame) -> DataFrame:
    dtypes = {"nodes": "BIGINT", "scores": "FLOAT", "fresh": "BOOLEAN"}
    empty_arrays = (
        f"CAST(array() AS ARRAY<{dtype}>) AS {name}" for name, dtype in dtypes.items()
    )
    return vectors.selectExpr(
        "id", "CAST(embedding AS ARRAY<FLOAT>) AS vector", *empty_arrays
    )


def merge_candidates(
    lists: DataFrame,
    candidates: DataFrame,
    partitioner: BlockPartitioner,
    max_length: int,
) -> DataFrame:
    """Merge candidates into each list and keep the top ``max_length``; lower node ids win ties."""

    def merge_block(current: pa.Table, incoming: pa.Table) -> pa.Table:
        current = current.sort_by("id")
        ids, *new_columns = unpack(incoming, "id", "node", "score")
        old_rows = parent_row_indices(current, "nodes")
        rows = np.concatenate([old_rows, current["id"].to_numpy().searchsorted(ids)])
        nodes, scores = map(
            np.concatenate, zip(unpack(current, "nodes", "scores"), new_columns)
        )
        order = np.lexsort((nodes, rows))
        order = order[run_starts(rows[order], nodes[order])]
        order = order[np.lexsort((-scores[order], rows[order]))]
        order = order[_ranks_within_runs(rows[order]) < max_length]
        offsets = rows[order].searchsorted(np.arange(current.num_rows))
        top_k = {
            "nodes": nodes[order],
            "scores": scores[order],
            "fresh": order >= len(old_rows),
        }
        columns = {
            name: to_list_array(values, offsets) for name, values in top_k.items()
        }
        return pa.table({"id": current["id"], "vector": current["vector"], **columns})

    return (
        partitioner.group(lists)
        .cogroup(candidates.groupBy("block"))
        .applyInArrow(merge_block, NEIGHBOUR_LISTS_SCHEMA)
    )


def local_join(
    members: pa.Table, max_candidates: int, partitioner: BlockPartitioner
) -> pa.Table:
    """Return each member's top-scoring candidates from each of its neighbourhoods.

    ``members`` has columns (id, vector, floor, circles), where ``circles`` holds neighbourhood ids.
    """
    ids = members["id"].to_numpy()
    thresholds = members["floor"].to_numpy()
    vectors, (neighbourhoods,) = _to_clipped_matrix(members), unpack(members, "circles")
    rows = parent_row_indices(members, "circles")
    order = np.lexsort((ids[rows], neighbourhoods))
    positions = _ranks_within_runs(neighbourhoods[order])
    padded_rows = np.full(((positions == 0).sum(), positions.max() + 1), -1)
    padded_rows[np.cumsum(positions == 0) - 1, positions] = rows[order]
    width = padded_rows.shape[1]
    candidates, k = [], min(max_candidates, width)
    for start in range(0, len(padded_rows), _NEIGHBOURHOODS_PER_BATCH):
        batch = padded_rows[start : start + _NEIGHBOURHOODS_PER_BATCH]
        batch_vectors = vectors[batch]
        scores = batch_vectors @ np.ascontiguousarray(batch_vectors.transpose(0, 2, 1))
        scores += np.where(batch < 0, -np.inf, 0).astype(np.float32)[:, None, :]
        scores[:, np.arange(width), np.arange(width)] = -np.inf
        top_k_idx = np.argpartition(scores, -k, axis=2)[:, :, -k:]
        scores = np.take_along_axis(scores, top_k_idx, axis=2)
        mask = scores > np.where(batch < 0, np.inf, thresholds[batch])[:, :, None]
        group_idx, member_idx, _ = np.nonzero(mask)
        candidates.append(
            (
                ids[batch[group_idx, member_idx]],
                ids[batch[group_idx, top_k_idx[mask]]],
                scores[mask],
            )
        )
    return partitioner.offers(*map(np.concatenate, zip(*candidates)))


def build_score_requests(
    beams: pa.Table, frontier: pa.Table, node_partitioner: BlockPartitioner
) -> pa.Table:
    """Build one request per beam and node block for the frontier's ``links`` not in the beam."""
    beams, frontier = beams.sort_by("id"), frontier.sort_by("id")
    (links,), (beam_nodes,) = unpack(frontier, "links"), unpack(beams, "nodes")
    query_ids = frontier["id"].to_numpy()[parent_row_indices(frontier, "links")]
    links_by_beam = np.split(links, query_ids.searchsorted(beams["id"].to_numpy()[1:]))
    nodes_by_beam = np.split(
        beam_nodes,
        parent_row_indices(beams, "nodes").searchsorted(np.arange(1, beams.num_rows)),
    )
    batches = []
    for row, (nodes, seen) in enumerate(
        zip(map(np.sort, links_by_beam), nodes_by_beam)
    ):
        nodes = np.setdiff1d(nodes[run_starts(nodes)], seen, assume_unique=True)
        packed = pack(node_partitioner.of(nodes), nodes=nodes)
        batches.append(
            packed.append_column("row", pa.array(np.full(packed.num_rows, row)))
        )
    requests = pa.Table.from_batches(batches).combine_chunks()
    beam_columns = {
        name: beams[name].take(requests["row"]) for name in ("id", "vector", "floor")
    }
    return pa.table(
        {"block": requests["block"], **beam_columns, "nodes": requests["nodes"]}
    )


def score_requested_nodes(
    requests: pa.Table, block: pa.Table, beam_partitioner: BlockPartitioner
) -> pa.Table:
    """Score the requested nodes and return those above each beam's threshold as candidates."""
    (nodes,), rows = unpack(requests, "nodes"), parent_row_indices(requests, "nodes")
    scores = np.zeros(0, np.float32)
    if requests.num_rows:
        block = block.sort_by("id")
        vectors = _to_clipped_matrix(block)
        node_indices = np.split(
            block["id"].to_numpy().searchsorted(nodes), run_starts(rows)[1:]
        )
        products = (
            vectors.take(idx, 0) @ query
            for idx, query in zip(node_indices, _to_clipped_matrix(requests))
        )
        scores = np.concatenate(list(products))
    mask = scores > requests["floor"].to_numpy()[rows]
    return beam_partitioner.offers(
        requests["id"].to_numpy()[rows[mask]], nodes[mask], scores[mask]
    )


def _to_clipped_matrix(table: pa.Table) -> np.ndarray:
    """Return the vectors as a matrix, clipped so that inner products cannot overflow float32."""
    return unpack(table, "vector")[0].clip(-1e15, 1e15).reshape(table.num_rows, -1)


def _ranks_within_runs(sorted_values: np.ndarray) -> np.ndarray:
    """Return each value's zero-based position within its run of equal values."""
    starts = run_starts(sorted_values)
    return np.arange(len(sorted_values)) - np.repeat(
        starts, np.diff(starts, append=len(sorted_values))
    )
