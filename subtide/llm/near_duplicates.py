"""Near-duplicate detection using SuperMinHash, LSH banding, verification and union-find.

1. Compute a signature and a shingle-set fingerprint for each document in one scan. Documents with
   identical sets are represented by the lowest doc_id from then on.
2. Assign documents to the same bucket when their signatures match in a band.
3. Verify each document against the leader of each of its buckets. This takes linear time and
   connects nearly all of a duplicate cluster, regardless of its size.
4. Skip buckets whose members are now in one component, since more edges would change nothing.
   Members of the remaining buckets go through ``prefix_filter``, which is exact. Buckets are never
   capped or expanded into all pairs.

Only texts that share a bucket are shuffled, and every step is materialized to the shared folder.
"""

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import DataFrame

from subtide.functions.columns import alias_exprs, with_columns
from subtide.llm import prefix_filter
from subtide.llm.components import connected_components, relabel_components
from subtide.llm.corpus import ROW_KEY_EXPRS, ROW_KEY, SAFE_TEXT, join_annotations
from subtide.llm.id_sets import drop_listed
from subtide.llm.packing import to_list_array
from subtide.llm.superminhash import band_buckets, shingle_sets, compute_signatures
from subtide.llm.words import split_batches
from subtide.operators.lookups import broadcast_if_small, materialize_lookup
from subtide.sources.scratch import Workspace, materialize, release_shuffles

_BATCH_BYTES = 1 << 20
_SKETCH = "doc_id bigint, text_hash bigint, size bigint, fingerprint binary, buckets array<bigint>"
_SETS = "doc_id bigint, component bigint, size bigint, shingles array<bigint>"


@dataclass(frozen=True)
class SimilarityConfig:
    """Shingling, similarity threshold and LSH settings.

    Two texts match if their sets of ``shingle_words``-word shingles have a Jaccard similarity of at
    least ``percent`` / 100. With the default bands, the probability that a pair shares no bucket is
    5e-6 at exactly 75% similarity, and below 1e-10 at 85%.
    """

    shingle_words: int = 5
    percent: int = 75
    bands: int = 32
    rows_per_band: int = 4

    def sketch(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            sets = shingle_sets(batch["text"], self.shingle_words)
            buckets = band_buckets(
                compute_signatures(sets, self.bands * self.rows_per_band), self.bands
            )
            yield pa.record_batch(
                {
                    **{name: batch[name] for name in ROW_KEY},
                    "size": [len(shingles) for shingles in sets],
                    "fingerprint": [
                        xxhash.xxh3_128_digest(shingles) for shingles in sets
                    ],
                    "buckets": to_list_array(
                        buckets.ravel(), np.arange(len(sets)) * self.bands
                    ),
                }
            )

    def spell_out(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            sets = [
                shingles.view(np.int64)
                for shingles in shingle_sets(batch["text"], self.shingle_words)
            ]
            ids = {name: batch[name] for name in ("doc_id", "component")}
            yield pa.record_batch(
                {**ids, "size": [len(shingles) for shingles in sets], "shingles": sets}
            )

    def confirm(self, batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            sets_by_side = (
                shingle_sets(batch[name], self.shingle_words)
                for name in ("text", "text_b")
            )
            yield batch.select(["a", "b"]).filter(list(map(self._links, *sets_by_side)))

    def _links(self, shingles: np.ndarray, other: np.ndarray) -> bool:
        overlap = len(np.intersect1d(shingles, other, assume_unique=True))
        return 100 * overlap >= self.percent * (len(shingles) + len(other) - overlap)


def find_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Assign each document in ``docs`` (integer doc_id, text) to a near-duplicate cluster.

    Returns one row per doc_id with n_shingles, component_id (the lowest id in its connected
    component), kept (whether doc_id equals component_id), text_hash and ``rows`` (the number of
    input rows with that id). Text is split on ASCII whitespace, with A to Z lower-cased. Matches
    are verified on the full shingle sets.

    Null and blank texts have no shingles and match nothing. Long texts are never truncated. Rows
    that share an id count as one document, using the text with the lowest hash. Rows with a null id
    are dropped, and empty input gives an empty result. Other columns are ignored.
    """
    docs = docs.selectExpr("CAST(doc_id AS BIGINT)", "text").filter(
        "doc_id IS NOT NULL"
    )
    with Workspace(docs.sparkSession, "near-duplicates") as workspace:
        sketches = _group_exact_duplicates(
            workspace.store(_compute_sketches(docs, similarity), "sketches")
        )
        representatives = sketches.filter("size > 0 AND doc_id = component")
        members = workspace.store(_bucket_members(representatives), "members")
        texts = workspace.store(_get_member_texts(docs, members), "texts")
        release_shuffles(docs.sparkSession)
        assignments = sketches.select(
            "doc_id", "size", "component", "text_hash", "rows"
        )
        for merges in _merge_steps(members, texts, similarity, workspace):
            assignments = relabel_components(assignments, merges)
        result = assignments.selectExpr(
            *("doc_id", "size AS n_shingles", "component AS component_id"),
            *("doc_id = component AS kept", "text_hash", "rows"),
        )
        return materialize(result, "near-duplicates")


def drop_near_duplicates(
    docs: DataFrame, similarity: SimilarityConfig = SimilarityConfig()
) -> DataFrame:
    """Deduplicate ``docs``, keeping one row with the lowest id from each cluster.

    All columns are preserved, and rows with a null id are always kept.
    """
    clusters = find_near_duplicates(docs, similarity)
    unique_docs = drop_listed(docs, clusters.filter("NOT kept OR rows > 1"))
    duplicate_keys = clusters.filter("kept AND rows > 1").select(*ROW_KEY)
    if duplicate_keys.isEmpty():
        return unique_docs
    return unique_docs.unionByName(
        join_annotations(docs, duplicate_keys, "inner").dropDuplicates(["doc_id"])
    )


def _compute_sketches(docs: DataFrame, similarity: SimilarityConfig) -> DataFrame:
    return (
        docs.selectExpr(*ROW_KEY_EXPRS, f"{SAFE_TEXT} AS text")
        .mapInArrow(similarity.sketch, _SKETCH)
        .groupBy("doc_id")
        .agg(
            *alias_exprs(
                first="min(struct(text_hash, size, fingerprint, buckets))",
                rows="count(*)",
            )
        )
        .select("doc_id", "rows", "first.*")
    )


def _group_exact_duplicates(sketches: DataFrame) -> DataFrame:
    """Add ``component``: the lowest id with an identical shingle set, or doc_id for an empty set."""
    representatives = (
        sketches.filter("size > 0")
        .groupBy("fingerprint")
        .agg(*alias_exprs(component="min(doc_id)", copies="count(*)"))
        .filter("copies > 1")
    )
    joined = sketches.join(
        materialize_lookup(representatives, "originals"), "fingerprint", "left"
    )
    return with_columns(joined, component="coalesce(component, doc_id)")


def _bucket_members(sketches: DataFrame) -> DataFrame:
    """Return the members of every bucket with multiple documents, along with the bucket's leader.

    The leader has the smallest shingle set, so a cluster's buckets mostly share one leader.
    Tie-breaking between sets of equal size does not affect the result.
    """
    entries = sketches.selectExpr(*ROW_KEY, "size", "explode(buckets) AS bucket")
    leader_expr = "min_by(doc_id, shiftleft(size, 32) + pmod(doc_id, 4294967296))"
    leaders = (
        entries.groupBy("bucket")
        .agg(
            *alias_exprs(
                leader=leader_expr, leader_size="min(size)", members="count(*)"
            )
        )
        .filter("members > 1")
    )
    return entries.join(materialize_lookup(leaders, "leaders"), "bucket")


def _get_member_texts(docs: DataFrame, members: DataFrame) -> DataFrame:
    member_docs = join_annotations(docs, members.select(*ROW_KEY).distinct(), "inner")
    return member_docs.selectExpr("doc_id", f"{SAFE_TEXT} AS text").distinct()


def _merge_steps(
    members: DataFrame,
    texts: DataFrame,
    similarity: SimilarityConfig,
    workspace: Workspace,
) -> Iterator[DataFrame]:
    """Yield component merge mappings, to be applied in order with ``relabel_components``."""
    spark = members.sparkSession
    percent = similarity.percent
    eligible_members = members.filter(
        f"doc_id != leader AND 100 * leader_size >= {percent:d} * size"
    )
    pairs = workspace.store(
        eligible_members.selectExpr("leader AS a", "doc_id AS b").distinct(), "pairs"
    )
    merges = connected_components(
        _verified(pairs, with_columns(texts, component="doc_id"), similarity),
        min_tasks=spark.sparkContext.defaultParallelism,
    )
    yield merges

    unresolved = materialize(_find_unresolved_members(members, merges), "unsettled")
    if unresolved.isEmpty():
        return
    texts = workspace.store(
        texts.join(broadcast_if_small(unresolved), "doc_id"), "texts"
    )
    release_shuffles(spark)
    sets = texts.mapInArrow(similarity.spell_out, _SETS)
    prefixes = workspace.store(prefix_filter.prefixes(sets, percent), "prefixes")
    for find_candidates in (
        prefix_filter.pivot_candidates,
        prefix_filter.all_candidates,
    ):
        release_shuffles(spark)
        pairs = workspace.store(find_candidates(prefixes, percent), "pairs")
        if not pairs.isEmpty():
            merges = connected_components(_verified(pairs, texts, similarity))
            yield merges
            prefixes = relabel_components(prefixes, merges)
            texts = relabel_components(texts, merges)


def _find_unresolved_members(members: DataFrame, merges: DataFrame) -> DataFrame:
    """Return (doc_id, component) for members of multi-component buckets, ignoring leaders."""
    non_leaders = members.filter("members > 2 AND doc_id != leader")
    labelled = relabel_components(
        non_leaders.selectExpr("bucket", "doc_id", "doc_id AS component"), merges
    )
    bucket_flags = labelled.groupBy("bucket").agg(
        *alias_exprs(mixed="min(component) != max(component)")
    )
    mixed_buckets = materialize_lookup(bucket_flags.filter("mixed"), "mixed-buckets")
    return (
        labelled.join(mixed_buckets, "bucket", "left_semi")
        .select("doc_id", "component")
        .distinct()
    )


def _verified(
    pairs: DataFrame, texts: DataFrame, similarity: SimilarityConfig
) -> DataFrame:
    """Return component edges (a, b) for document pairs (a, b) that meet the similarity threshold."""
    return (
        pairs.join(
            texts.selectExpr("doc_id AS b", "component AS of_b", "text AS text_b"), "b"
        )
        .join(texts.selectExpr("doc_id AS a", "component AS of_a", "text"), "a")
        .selectExpr("of_a AS a", "of_b AS b", "text", "text_b")
        .mapInArrow(similarity.confirm, "a bigint, b bigint")
    )
