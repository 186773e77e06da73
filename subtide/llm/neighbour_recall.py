"""Tune graph search to a target recall, measured by brute force on a sample of queries.

The required beam width depends on the number and distribution of the vectors, so no single width
suits all tables. A bounded sample of queries is therefore scored against every vector in one scan,
and the search is retried with a wider beam if it misses the target.
"""

import logging
from collections.abc import Iterator
from functools import partial
from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import xxhash64

from subtide.functions.columns import alias_exprs, with_columns
from subtide.llm.neighbours import BEAM, NeighbourGraph, search, filter_valid_queries
from subtide.llm.packing import unpack

log = logging.getLogger(__name__)

MIN_RECALL = 0.92
MAX_BEAM = 16 * BEAM
RECALL_SAMPLE_SIZE = 256

_VECTORS_PER_BATCH = 4_096
# Relative tolerance, well above the floating-point error caused by a different summation order.
_SCORE_TOLERANCE = 1e-9


class SearchResult(NamedTuple):
    """The output of ``search``, with its measured recall and the beam width used."""

    neighbours: DataFrame
    recall: float
    beam: int


def search_to_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    k: int = 20,
    min_recall: float = MIN_RECALL,
    beam_width: int = BEAM,
    max_beam_width: int = MAX_BEAM,
) -> SearchResult:
    """Run ``search`` for all queries, doubling the beam width until recall reaches ``min_recall``.

    If recall is still too low at ``max_beam_width``, log a warning and return that result.
    """
    while True:
        neighbours = search(graph, queries, k, beam_width)
        recall = measure_recall(graph, queries, neighbours, k)
        level = logging.INFO if recall >= min_recall else logging.WARNING
        log.log(
            level,
            "A beam of %d has a recall of %.3f; %s is wanted.",
            beam_width,
            recall,
            min_recall,
        )
        if recall >= min_recall or beam_width >= max_beam_width:
            return SearchResult(neighbours, recall, beam_width)
        beam_width = min(2 * max(beam_width, 2 * k), max_beam_width)


def measure_recall(
    graph: NeighbourGraph,
    queries: DataFrame,
    neighbours: DataFrame,
    k: int = 20,
    max_queries: int = RECALL_SAMPLE_SIZE,
) -> float:
    """Return recall@k for ``neighbours``, the output of ``search``.

    Recall is measured on a deterministic sample of at most ``max_queries`` queries. A vector that
    ties with the last true neighbour counts as a hit. Recall is 1 if there are no true neighbours.
    """
    sample = (
        filter_valid_queries(graph, queries)
        .orderBy(xxhash64("id"))
        .limit(max_queries)
        .toArrow()
    )
    if not sample.num_rows:
        return 1.0
    score_partition = partial(
        _top_k_scores, sample["id"].to_numpy(), _embedding_matrix(sample), k
    )
    ranked = with_columns(
        graph.vectors.mapInArrow(score_partition, "query_id bigint, score double"),
        rank="row_number() OVER (PARTITION BY query_id ORDER BY score DESC)",
    )
    ground_truth = (
        ranked.filter(f"rank <= {k:d}")
        .groupBy("query_id")
        .agg(*alias_exprs(bar="min(score)", wanted="count(*)"))
    )
    (recall,) = (
        ground_truth.join(neighbours.filter(f"rank <= {k:d}"), "query_id", "left")
        .groupBy("query_id", "wanted")
        .agg(
            *alias_exprs(hits=f"count_if(score >= bar - abs(bar) * {_SCORE_TOLERANCE})")
        )
        .selectExpr("coalesce(sum(hits) / sum(wanted), 1D)")
        .first()
    )
    return recall


def _top_k_scores(
    ids: np.ndarray, queries: np.ndarray, k: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Yield each query's top ``k`` inner products within one partition, excluding self-matches."""
    top_scores = np.full((len(ids), k), -np.inf)
    for batch in batches:
        for start in range(0, batch.num_rows, _VECTORS_PER_BATCH):
            block = batch.slice(start, _VECTORS_PER_BATCH)
            scores = queries @ _embedding_matrix(block).T
            scores[ids[:, None] == block["id"].to_numpy()] = -np.inf
            top_scores = np.partition(np.hstack([top_scores, scores]), -k, axis=1)[
                :, -k:
            ]
    rows, cols = np.nonzero(top_scores > -np.inf)
    yield pa.record_batch({"query_id": ids[rows], "score": top_scores[rows, cols]})


def _embedding_matrix(table: pa.Table | pa.RecordBatch) -> np.ndarray:
    return unpack(table, "embedding")[0].astype(np.float64).reshape(table.num_rows, -1)
