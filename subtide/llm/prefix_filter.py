"""Exact prefix filtering to find the remaining edges between components without an all-pairs join.

Shingles are ordered globally, rarest first. The overlap of two sets is bounded by the number of
shingles in either one from their first common shingle onwards, so similar sets must have
overlapping prefixes. Shingles unique to one component sort first, since no other can share them.
Boilerplate sorts last, so documents that share only boilerplate never become candidates.

Candidate pairs go through a bitmap filter before their texts are fetched. Each shingle flips one
bit of its set's bitmap, so the Hamming distance between two bitmaps is a lower bound on the size of
the sets' symmetric difference.

Sets have columns (doc_id, component, size, shingles), and the Jaccard threshold is
``percent`` / 100.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import col

from subtide.functions.columns import alias_exprs, with_columns
from subtide.operators.lookups import materialize_lookup

_BITMAP_WORDS = 8
_SET_COLUMNS = "doc_id, component, size, rest, shareable, bitmap"


def prefixes(sets: DataFrame, percent: int) -> DataFrame:
    """Return the prefix shingles at which a set can first match a similar set in another component.

    ``rest`` is the number of the set's shingles from this one onwards. ``shareable`` counts the
    set's shingles that also occur in other components, and ``bitmap`` is built from those.
    """
    postings = sets.selectExpr(
        "doc_id", "component", "size", "explode(shingles) AS shingle"
    )
    shared_shingles = (
        postings.groupBy("shingle")
        .agg(*alias_exprs(holders="count(*)", mixed="min(component) != max(component)"))
        .filter("mixed")
        .drop("mixed")
    )
    doc_window = "OVER (PARTITION BY doc_id)"
    suffix_length = (
        "row_number() OVER (PARTITION BY doc_id ORDER BY holders DESC, shingle)"
    )
    word_idx = f"pmod(shiftright(shingle, 6), {_BITMAP_WORDS})"
    bit_mask = "shiftleft(1L, int(shingle & 63))"
    word_exprs = (
        f"bit_xor(IF({word_idx} = {n}, {bit_mask}, 0)) {doc_window}"
        for n in range(_BITMAP_WORDS)
    )
    ranked = with_columns(
        postings.join(
            materialize_lookup(shared_shingles, "shared-shingles"), "shingle"
        ),
        rest=suffix_length,
        shareable=f"count(*) {doc_window}",
        bitmap=f"array({', '.join(word_exprs)})",
    )
    return ranked.filter(f"100L * rest >= {percent:d} * size").drop("holders")


def pivot_candidates(early: DataFrame, percent: int) -> DataFrame:
    """Return candidate pairs (a, b) between each set and the pivot of each of its prefix shingles.

    ``early`` is the output of ``prefixes``. A shingle's pivot is the set with the highest
    ``rest / size``. This yields few pairs but connects most of a large cluster of similar sets.
    """
    pivot_expr = f"max(struct(rest / size AS share, -doc_id AS tie, {_SET_COLUMNS}))"
    pivots = (
        _indexing_prefixes(early, percent)
        .groupBy("shingle")
        .agg(*alias_exprs(other=pivot_expr))
    )
    return _candidate_pairs(
        early.join(materialize_lookup(pivots, "pivots"), "shingle"), percent
    )


def all_candidates(early: DataFrame, percent: int) -> DataFrame:
    """Return candidate pairs (a, b) that cover every match between different components.

    Each set is first checked against component-level bounds. This avoids joining it to members of
    its own component, or of a component in which no member could meet the threshold.
    """
    index_prefixes = _indexing_prefixes(early, percent)
    bounds = (
        index_prefixes.groupBy("shingle", "component")
        .agg(*alias_exprs(size="min(size)", rest="max(rest)"))
        .selectExpr("shingle", "struct(component, size, rest) AS other")
    )
    probes = (
        early.join(materialize_lookup(bounds, "component-bounds"), "shingle")
        .filter(
            f"{_candidate_predicate('least(rest, other.rest)', percent)} AND other.size <= size"
        )
        .withColumn("target", col("other.component"))
        .drop("other")
    )
    members = index_prefixes.selectExpr(
        "shingle", "component AS target", f"struct({_SET_COLUMNS}) AS other"
    )
    return _candidate_pairs(probes.join(members, ["shingle", "target"]), percent)


def _indexing_prefixes(early: DataFrame, percent: int) -> DataFrame:
    """Return the shorter prefixes that suffice to match a set with one of equal or greater size."""
    return early.filter(f"{100 + percent:d}L * rest >= {2 * percent:d} * size")


def _candidate_predicate(max_overlap: str, percent: int) -> str:
    meets_threshold = (
        f"{100 + percent:d}L * {max_overlap} >= {percent:d} * (size + other.size)"
    )
    return f"component != other.component AND {meets_threshold}"


def _candidate_pairs(prefix_matches: DataFrame, percent: int) -> DataFrame:
    hamming_distance = " + ".join(
        f"bit_count(bitmap[{n}] ^ other.bitmap[{n}])" for n in range(_BITMAP_WORDS)
    )
    max_overlap = f"least(rest, other.rest, (shareable + other.shareable - ({hamming_distance})) div 2)"
    return (
        prefix_matches.filter(_candidate_predicate(max_overlap, percent))
        .selectExpr(
            "least(doc_id, other.doc_id) AS a", "greatest(doc_id, other.doc_id) AS b"
        )
        .distinct()
    )
