"""Approximate nearest neighbours by inner product, using an NN-descent graph (Dong et al., 2011).

NN-descent assumes that a neighbour of a neighbour is likely a neighbour. Each pass joins every
node's *neighbourhood* (its neighbours and a sample of its reverse neighbours, keyed by ``circle``)
to their vectors and scores the members pairwise. Queries use greedy beam search, keeping the best
nodes found so far and expanding the newly added ones.

A single graph covers all vectors. Neither the graph nor the vectors are broadcast or collected:
each task holds one bounded block, and every pass and hop is materialized to the shared folder.
"""

import math
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import (
    array,
    desc,
    explode,
    expr,
    isnull,
    lit,
    when,
    xxhash64,
)

from subtide.functions.columns import alias_exprs, with_columns
from subtide.llm.neighbour_lists import (
    CANDIDATES_SCHEMA,
    REQUESTS_SCHEMA,
    BlockPartitioner,
    score_requested_nodes,
    init_neighbour_lists,
    admission_threshold,
    local_join,
    build_score_requests,
    merge_candidates,
)
from subtide.sources.files import escape_glob
from subtide.sources.scratch import Workspace, materialize, release_shuffles

DEGREE = 40
BEAM = 200

_FLOATS_PER_BLOCK = 1 << 18
_BEAM_NODES_PER_BLOCK = 40_000
_RANDOM_CIRCLES, _RANDOM_CIRCLE_SIZE = 3, 160
_CANDIDATES_PER_NEIGHBOURHOOD = 4
_ENTRY_NODES = 8


@dataclass(frozen=True)
class NeighbourGraph:
    """Materialized tables of all valid ``vectors`` (id, embedding) and ``nodes`` (id, vector, links).

    Identical vectors are deduplicated into one node with their lowest id, so duplicates cannot fill
    its neighbour list.
    """

    vectors: DataFrame
    nodes: DataFrame
    dimensions: int
    blocks: BlockPartitioner

    def save(self, path: str) -> None:
        """Write the graph to a new folder so that later applications can reuse it."""
        self.vectors.write.parquet(f"{path}/vectors")
        self.nodes.write.parquet(f"{path}/nodes")

    @classmethod
    def load(cls, spark: SparkSession, path: str) -> "NeighbourGraph":
        """Load a graph written by ``save``."""
        folder = escape_glob(path)
        vectors, nodes = (
            spark.read.parquet(f"{folder}/{name}") for name in ("vectors", "nodes")
        )
        return cls(vectors, nodes, *_plan_layout(vectors))


def build_graph(
    embeddings: DataFrame,
    degree: int = DEGREE,
    min_update_rate: float = 0.2,
    max_passes: int = 20,
) -> NeighbourGraph:
    """Build an approximate k-NN graph of ``embeddings`` (integer vec_id, embedding), k = ``degree``.

    Stops when the fraction of neighbours replaced in a pass falls below ``min_update_rate``, or
    after ``max_passes``.

    Rows with a null id are dropped, as are vectors that are null or zero, contain a null or
    non-finite element, or do not have the most common length. Rows that share an id are
    deduplicated to their greatest vector. Empty input gives an empty graph, and other columns are
    ignored.
    """
    spark = embeddings.sparkSession
    vectors = materialize(_filter_valid_embeddings(embeddings), "vectors")
    dimensions, partitioner = _plan_layout(vectors)
    vectors = vectors.filter(f"size(embedding) = {dimensions}")
    with Workspace(spark, "neighbour-graph") as workspace:
        distinct_vectors = vectors.groupBy("embedding").agg(*alias_exprs(id="min(id)"))
        lists = workspace.store(init_neighbour_lists(distinct_vectors), "lists")
        neighbourhoods, max_candidates = _random_neighbourhoods(lists), degree
        for pass_idx in range(max_passes):
            candidates = _generate_candidates(
                lists, neighbourhoods, degree, max_candidates, partitioner
            )
            lists = workspace.store(
                merge_candidates(lists, candidates, partitioner, degree), "lists"
            )
            release_shuffles(spark)
            neighbourhoods, max_candidates = (
                _sample_neighbourhoods(lists, degree, pass_idx),
                _CANDIDATES_PER_NEIGHBOURHOOD,
            )
            update_rate_expr = (
                "try_divide(sum(size(array_remove(fresh, false))), sum(size(fresh)))"
            )
            if (lists.selectExpr(update_rate_expr).first()[0] or 0) < min_update_rate:
                break
        links = neighbourhoods.groupBy(*alias_exprs(id="circle")).agg(
            *alias_exprs(links="collect_set(member)")
        )
        nodes = materialize(
            lists.select("id", "vector").join(links, "id"), "neighbour-graph"
        )
    return NeighbourGraph(vectors, nodes, dimensions, partitioner)


def search(
    graph: NeighbourGraph, queries: DataFrame, k: int = 20, beam_width: int = BEAM
) -> DataFrame:
    """Find the approximate ``k`` nearest neighbours of each query (vec_id, embedding).

    Returns (query_id, rank, vec_id, score). The score is the inner product of the original vectors
    in double precision. Ranks start at 1, and the lower vec_id wins ties. The row with the query's
    own id is never returned.

    The search starts at the node equal to the query, if there is one, and stops when a hop adds
    nothing to the top fifth of the beam or its top 2k, whichever is larger. A larger ``beam_width``
    improves recall, and ``neighbour_recall`` tunes it against measured recall. Queries are
    validated as in ``build_graph``.
    """
    spark = queries.sparkSession
    beam_width = max(beam_width, 2 * k + 1)
    with Workspace(spark, "neighbour-search") as workspace:
        queries = workspace.store(filter_valid_queries(graph, queries), "queries")
        partitioner = _make_partitioner(
            queries, queries.count() * beam_width / _BEAM_NODES_PER_BLOCK
        )
        beams = init_neighbour_lists(queries)
        frontier, converged = _entry_steps(graph, beams), []
        while not converged or not beams.isEmpty():
            candidates = _expand_beams(graph, beams, frontier, beam_width, partitioner)
            beams = workspace.store(
                merge_candidates(beams, candidates, partitioner, beam_width),
                f"hop-{len(converged)}",
            )
            release_shuffles(spark)
            is_active = expr(
                f"array_contains(slice(fresh, 1, {max(2 * k, beam_width // 5):d}), true)"
            )
            converged.append(beams.filter(~is_active))
            beams = beams.filter(is_active)
            frontier = beams.selectExpr(
                "id", "explode(filter(nodes, (_, at) -> fresh[at])) AS node"
            )
        for hop_beams in converged[1:]:
            converged[0] = converged[0].union(hop_beams)
        return materialize(_rerank_exact(graph, queries, converged[0], k), "neighbours")


def filter_valid_queries(graph: NeighbourGraph, queries: DataFrame) -> DataFrame:
    """Return (id, embedding) for the queries that ``search`` accepts."""
    return _filter_valid_embeddings(queries).filter(
        f"size(embedding) = {graph.dimensions}"
    )


def _filter_valid_embeddings(embeddings: DataFrame) -> DataFrame:
    is_finite = "forall(embedding, x -> coalesce(abs(x) < double('inf'), false))"
    return (
        embeddings.selectExpr("CAST(vec_id AS BIGINT) AS id", "embedding")
        .filter(f"id IS NOT NULL AND {is_finite} AND exists(embedding, x -> x != 0)")
        .groupBy("id")
        .agg(*alias_exprs(embedding="max(embedding)"))
    )


def _plan_layout(vectors: DataFrame) -> tuple[int, BlockPartitioner]:
    """Return the most common vector length and a partitioner sized for vectors of that length."""
    length_counts = vectors.groupBy(*alias_exprs(length="size(embedding)")).count()
    dimensions, count = length_counts.orderBy(desc("count"), "length").first() or (0, 0)
    return dimensions, _make_partitioner(
        vectors, count * max(dimensions, 64) / _FLOATS_PER_BLOCK
    )


def _make_partitioner(df: DataFrame, min_blocks: float) -> BlockPartitioner:
    return BlockPartitioner(
        max(math.ceil(min_blocks), 4 * df.sparkSession.sparkContext.defaultParallelism)
    )


def _random_neighbourhoods(lists: DataFrame) -> DataFrame:
    """Return (circle, member) for the first pass by hashing nodes into small groups several times."""
    num_groups = max(lists.count() // _RANDOM_CIRCLE_SIZE, 1)
    replicated = lists.selectExpr(
        "id AS member", f"explode(sequence(1, {_RANDOM_CIRCLES})) AS deal"
    )
    neighbourhood_expr = (
        f"pmod(xxhash64(deal, member), {num_groups}) * {_RANDOM_CIRCLES} + deal"
    )
    return replicated.selectExpr(f"{neighbourhood_expr} AS circle", "member")


def _sample_neighbourhoods(lists: DataFrame, degree: int, seed: int) -> DataFrame:
    """Return (circle, member) for each node, its neighbours and up to ``degree`` reverse neighbours.

    Reverse neighbours are resampled in each pass. Spark also applies the limit before the shuffle,
    so a node with a high in-degree does not become a hot key.
    """
    rank_expr = f"row_number() OVER (PARTITION BY circle ORDER BY xxhash64({seed:d}, circle, member))"
    reverse_edges = (
        lists.selectExpr("explode(nodes) AS circle", "id AS member")
        .withColumn("draw", expr(rank_expr))
        .filter(f"draw <= {degree:d}")
    )
    forward_edges = lists.selectExpr(
        "id AS circle", "explode(array_append(nodes, id)) AS member"
    )
    return forward_edges.union(reverse_edges.drop("draw"))


def _generate_candidates(
    lists: DataFrame,
    neighbourhoods: DataFrame,
    degree: int,
    max_candidates: int,
    partitioner: BlockPartitioner,
) -> DataFrame:
    """Generate candidates from neighbours of neighbours, shuffling a vector once per target block."""
    return (
        neighbourhoods.groupBy(
            *alias_exprs(id="member", block=partitioner.sql("circle"))
        )
        .agg(*alias_exprs(circles="collect_set(circle)"))
        .join(lists.selectExpr("id", "vector", admission_threshold(degree)), "id")
        .groupBy("block")
        .applyInArrow(
            lambda members: local_join(members, max_candidates, partitioner),
            CANDIDATES_SCHEMA,
        )
    )


def _entry_steps(graph: NeighbourGraph, beams: DataFrame) -> DataFrame:
    """Return entry points (id, node): the node equal to each query, or else a fixed random sample."""
    sampled_nodes = (
        graph.nodes.select("id").orderBy(xxhash64("id")).limit(_ENTRY_NODES).collect()
    )
    default_nodes = lit([row.id for row in sampled_nodes]).cast("array<bigint>")
    entry_nodes = when(isnull("own"), default_nodes).otherwise(array("own"))
    joined = beams.join(graph.nodes.selectExpr("vector", "id AS own"), "vector", "left")
    return joined.select("id", explode(entry_nodes).alias("node"))


def _expand_beams(
    graph: NeighbourGraph,
    beams: DataFrame,
    frontier: DataFrame,
    beam_width: int,
    beam_partitioner: BlockPartitioner,
) -> DataFrame:
    """Generate candidates by scoring the nodes adjacent to ``frontier`` (id, node)."""
    node_partitioner = graph.blocks
    frontier_links = frontier.join(
        graph.nodes.selectExpr("id AS node", "links"), "node"
    )
    requests = (
        beam_partitioner.group(
            beams.selectExpr("id", "vector", "nodes", admission_threshold(beam_width))
        )
        .cogroup(beam_partitioner.group(frontier_links.selectExpr("id AS id", "links")))
        .applyInArrow(
            lambda left, right: build_score_requests(left, right, node_partitioner),
            REQUESTS_SCHEMA,
        )
    )
    return (
        requests.groupBy("block")
        .cogroup(node_partitioner.group(graph.nodes.select("id", "vector")))
        .applyInArrow(
            lambda left, right: score_requested_nodes(left, right, beam_partitioner),
            CANDIDATES_SCHEMA,
        )
    )


def _rerank_exact(
    graph: NeighbourGraph, queries: DataFrame, beams: DataFrame, k: int
) -> DataFrame:
    """Rescore each beam's best nodes and their duplicates in double precision; keep the top ``k``."""
    duplicate_window = "OVER (PARTITION BY embedding ORDER BY id)"
    # Lower ids win ties, so only a vector's first k + 1 duplicates can ever be returned.
    node_vectors = (
        with_columns(graph.vectors, copy=f"row_number() {duplicate_window}")
        .filter(f"copy <= {k + 1:d}")
        .selectExpr("id AS vec_id", "embedding", f"min(id) {duplicate_window} AS node")
    )
    products = "zip_with(query, embedding, (x, y) -> double(x) * double(y))"
    scored = (
        beams.join(queries.selectExpr("id", "embedding AS query"), "id")
        .selectExpr(
            "id AS query_id",
            "query",
            f"explode(slice(nodes, 1, {2 * k + 1:d})) AS node",
        )
        .join(materialize(node_vectors, "vector-copies"), "node")
        .filter("vec_id != query_id")
        .selectExpr(
            "query_id", "vec_id", f"aggregate({products}, 0D, (s, x) -> s + x) AS score"
        )
    )
    rank_expr = (
        "row_number() OVER (PARTITION BY query_id ORDER BY score DESC, vec_id) AS rank"
    )
    return scored.selectExpr("query_id", rank_expr, "vec_id", "score").filter(
        f"rank <= {k:d}"
    )
