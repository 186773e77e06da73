"""Detect licence texts and notices anywhere in a document using only Spark SQL.

Text is tokenised into lower-cased runs of letters and digits, so line wrapping, comment markers and
punctuation are ignored. A passage matches a template if the Dice coefficient of their word bigram
sets (twice the intersection size divided by the sum of the set sizes) reaches a threshold.

A notice is a small part of its document, so candidate passages are located first. A trigram that
occurs exactly once in a template is an anchor: it implies where the template would start and end in
the document. A licence text or header may be truncated, so the span from its first anchor to its
last is also a candidate, as are extensions of that span to any further template bigram, such as a
trailing "version 3". Each candidate is then compared with the templates of compatible size.
"""

from pyspark.sql import DataFrame
from pyspark.sql.functions import expr

from subtide.functions.columns import alias_exprs, with_columns
from subtide.llm.corpus import ROW_KEY_EXPRS, ROW_KEY, join_annotations
from subtide.llm.license_templates import standard_templates
from subtide.llm.windows import assign_island_ids, word_windows
from subtide.operators.lookups import materialize_lookup
from subtide.sources.scratch import materialize

MIN_DICE_PERCENT = 80

_ANCHOR_WORDS = 3
# Shorter one-line templates are notices, compared in full as truncation may drop the licence name.
_FULL_TEXT_WORDS = 50
_IS_MULTILINE = r"text RLIKE r'\S\h*+\R\s*+\S' AS several_lines"
_WORDS = r"regexp_extract_all(lower(text), r'[\p{L}\p{N}]+', 0) AS words"
_BIGRAMS = (
    "array_distinct(zip_with(slice(words, 1, size(words) - 1), slice(words, 2, size(words) - 1),"
    " (one, next) -> concat(one, ' ', next)))"
)


def find_licenses(
    docs: DataFrame,
    templates: DataFrame | None = None,
    min_percent: int = MIN_DICE_PERCENT,
) -> DataFrame:
    """Add a ``licenses`` column to ``docs`` (doc_id, text) listing the matches in text order.

    Each match has ``start`` and ``end`` word offsets (zero-based, end-exclusive), a ``license`` and
    a ``dice`` score of at least ``min_percent`` / 100. Among overlapping matches the highest score
    is kept, with ties broken by most shared bigrams, then by licence name. ``templates`` (license,
    text) defaults to ``standard_templates``; templates with a null license or fewer than three
    words are ignored. A single-line template under 50 words is a notice and is only compared at
    full length; all other templates also match truncated text.

    Null and empty texts have no matches, and long texts are scanned in full. Duplicate rows and
    rows with a null or duplicate doc_id each get the matches for their own text. Empty input yields
    empty output. Other columns are preserved; an existing ``licenses`` column is overwritten.
    """
    if not 0 < min_percent <= 100:
        raise ValueError("min_percent must be from 1 to 100.")
    if templates is None:
        templates = standard_templates(docs.sparkSession)
    tokenized_templates = materialize(
        templates.selectExpr("license", _WORDS, _IS_MULTILINE)
        .filter(f"license IS NOT NULL AND size(words) >= {_ANCHOR_WORDS}")
        .distinct(),
        "license-templates",
    )
    passages = _find_candidate_passages(
        docs.select("doc_id", "text"), tokenized_templates, min_percent
    )
    matches = _match_templates(passages, tokenized_templates, min_percent)
    return with_columns(
        join_annotations(docs, _suppress_overlapping_matches(matches)),
        licenses="coalesce(licenses, array())",
    )


def _find_candidate_passages(
    docs: DataFrame, templates: DataFrame, min_percent: int
) -> DataFrame:
    """Return the document spans that align with a template, with their ``words``."""
    distinct_templates = templates.groupBy("words").agg(
        *alias_exprs(
            may_be_cut=f"any(several_lines OR size(words) >= {_FULL_TEXT_WORDS})"
        )
    )
    distinct_templates = with_columns(
        distinct_templates, template="xxhash64(words)", length="size(words)"
    )
    group_cols = (*ROW_KEY, "template", "length", "may_be_cut")
    anchors = (
        word_windows(distinct_templates, _ANCHOR_WORDS)
        .groupBy("window_hash", "template", "length", "may_be_cut")
        .agg(*alias_exprs(offset="min(start)", places="count(*)"))
        .filter("places = 1")
    )
    anchor_matches = (
        word_windows(docs.selectExpr(*ROW_KEY_EXPRS, _WORDS), _ANCHOR_WORDS)
        .join(materialize_lookup(anchors, "license-anchors"), "window_hash")
        .groupBy(*group_cols, *alias_exprs(origin="start - offset"))
        .agg(*alias_exprs(first="min(start)", last="max(start)"))
    )
    anchor_range_expr = "struct(template, first - start AS first, last - start AS last)"
    span_expr = (
        f"struct(start, end, IF(may_be_cut, {anchor_range_expr}, NULL) AS anchored)"
    )
    # Insertions and deletions shift the origin slightly; a large shift means a separate occurrence.
    candidate_spans = (
        assign_island_ids(
            anchor_matches.repartition(*ROW_KEY),
            group_cols,
            "origin",
            "origin + 1 + length div 3",
        )
        .groupBy(*group_cols, "island")
        .agg(
            *alias_exprs(
                start="greatest(min_by(origin, first), 0)",
                end="max_by(origin, last) + length",
                first="min(first)",
                last="max(last)",
            )
        )
        .groupBy(*ROW_KEY)
        .agg(*alias_exprs(places=f"collect_set({span_expr})"))
    )
    windows = (
        join_annotations(docs, candidate_spans, "inner")
        .selectExpr(*ROW_KEY_EXPRS, _WORDS, "places")
        .selectExpr(*ROW_KEY, "words", "inline(places)")
        .selectExpr(
            *ROW_KEY,
            "start",
            "anchored",
            "slice(words, start + 1, end - start) AS words",
        )
    )
    return _with_candidate_spans(
        windows, distinct_templates.filter("may_be_cut"), min_percent
    )


def _with_candidate_spans(
    windows: DataFrame, templates: DataFrame, min_percent: int
) -> DataFrame:
    """Return each window and, if it is ``anchored``, its subspans that contain all the anchors.

    An optimal span starts and ends on a template bigram. Bigrams outside the anchors are only
    considered if the window shares enough bigrams for a subspan to reach ``min_percent``.
    """
    template_bigrams = materialize_lookup(
        templates.selectExpr("template", f"{_BIGRAMS} AS wanted"), "license-texts"
    )
    can_reach_threshold = (
        f"{200 - min_percent:d}L * size(array_intersect({_BIGRAMS}, wanted))"
        f" >= {min_percent:d}L * size(wanted)"
    )
    shared_offsets_expr = (
        "filter(sequence(0, size(words) - 2),"
        " n -> array_contains(wanted, concat(words[n], ' ', words[n + 1])))"
    )
    anchor_bounds_expr = "array(anchored.first, anchored.last + 1)"
    boundaries_expr = f"IF(wanted IS NOT NULL AND {can_reach_threshold}, {shared_offsets_expr}, {anchor_bounds_expr})"
    full_span_expr = "array(struct(0 AS low, size(words) AS high))"
    subspans_expr = (
        "flatten(transform(filter(edges, n -> n <= anchored.first), one -> transform("
        "filter(edges, n -> n > anchored.last), other -> struct(one AS low, other + 2 AS high))))"
    )
    return (
        with_columns(windows, template="anchored.template")
        .join(template_bigrams, "template", "left")
        .selectExpr(
            *ROW_KEY,
            "start",
            "words",
            "anchored",
            f"explode(array({boundaries_expr})) AS edges",
        )
        .selectExpr(
            *ROW_KEY,
            "start",
            "words",
            f"inline(array_union({full_span_expr}, {subspans_expr}))",
        )
        .selectExpr(
            *ROW_KEY,
            "start + low AS start",
            "slice(words, low + 1, high - low) AS words",
        )
    )


def _match_templates(
    passages: DataFrame, templates: DataFrame, min_percent: int
) -> DataFrame:
    """Return the passage-template pairs whose Dice coefficient reaches ``min_percent``.

    A match requires set sizes within a factor of (200 - min_percent) / min_percent. The join key is
    the bit length of the set size, which prunes templates that are far too long or too short.
    """
    template_bigrams = templates.selectExpr(
        "license", f"{_BIGRAMS} AS wanted"
    ).selectExpr(
        "*",
        f"ceil(size(wanted) * {min_percent:d} / {200 - min_percent:d}) AS fewest",
        f"floor(size(wanted) * {200 - min_percent:d} / {min_percent:d}) AS most",
    )
    size_buckets_expr = "explode(sequence(length(bin(fewest)), length(bin(most))))"
    # explode(array(...)) makes Spark compute the bigram set once instead of at every reference.
    passage_bigrams = passages.selectExpr(
        *ROW_KEY,
        "start",
        "start + size(words) AS end",
        f"explode(array({_BIGRAMS})) AS bigrams",
    )
    return (
        with_columns(passage_bigrams, magnitude="length(bin(size(bigrams)))")
        .join(
            materialize_lookup(
                with_columns(template_bigrams, magnitude=size_buckets_expr),
                "license-sets",
            ),
            "magnitude",
        )
        .filter("size(bigrams) BETWEEN fewest AND most")
        .selectExpr(
            *(*ROW_KEY, "start", "end", "license"),
            "size(array_intersect(bigrams, wanted)) AS shared",
            "size(bigrams) + size(wanted) AS sizes",
        )
        .filter(f"200L * shared >= {min_percent:d}L * sizes")
        .withColumn("dice", expr("2 * shared / sizes"))
    )


def _suppress_overlapping_matches(matches: DataFrame) -> DataFrame:
    """Select matches best first, dropping any that overlap a selected one by half of either span."""
    sort_key_expr = (
        "struct(-dice, -shared, license, struct(start, end, license, dice) AS match)"
    )
    overlap_condition = (
        "2 * (least(one.end, other.end) - greatest(one.start, other.start))"
        " >= least(one.end - one.start, other.end - other.start)"
    )
    selected_matches_expr = (
        "aggregate(ranked, slice(ranked, 1, 0),"
        f" (kept, one) -> IF(exists(kept, other -> {overlap_condition}), kept, concat(kept, array(one))))"
    )
    return (
        assign_island_ids(matches, ROW_KEY, "start", "end - 1")
        .groupBy(*ROW_KEY, "island")
        .agg(*alias_exprs(ranked=f"sort_array(collect_set({sort_key_expr})).match"))
        .groupBy(*ROW_KEY)
        .agg(
            *alias_exprs(
                licenses=f"sort_array(flatten(collect_list({selected_matches_expr})))"
            )
        )
    )
