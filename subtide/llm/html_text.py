"""Extract the main text of web pages using tag-path ratios.

The paragraphs of an article share a tag path, which has far more text and punctuation than the
paths of menus and notices. Text length and punctuation counts are aggregated per path and fused
into one score, the scores are smoothed over neighbouring paths, and paths that score close enough
to the maximum are kept. A one-word paragraph is retained through its path's score, and a heading or
list through the scores of its neighbours.

All statistics are computed per page, so extraction requires no shuffle.
"""

import math
import re
from collections import Counter, defaultdict

import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql.functions import arrow_udf, expr

from subtide.llm.html_blocks import HEADING_TAGS, Page, TagPath, parse_page

THRESHOLD = 0.45

# Fraction of a score that smoothing propagates out of a container and into a <div>, respectively.
_OUTWARD_DECAY = 0.4
_CONTAINER_DECAY = 0.6
_MIN_ARTICLE_SHARE = 0.2
# Sentence punctuation of Latin, Arabic, Devanagari and East Asian scripts.
_PUNCTUATION = re.compile("[.,;:!?،؟।、。，；：！？]")


def extract_main_text(pages: DataFrame, threshold: float = THRESHOLD) -> DataFrame:
    """Add a ``text`` column to ``pages`` with the main text extracted from ``html``.

    Character references are decoded, whitespace within a block is collapsed to one space, and
    blocks are emitted in document order, one per line. ``<br>`` ends a block. A path is kept if its
    smoothed score is at least ``threshold`` times the page's highest score.

    Null or empty HTML and boilerplate-only pages yield an empty string. Long pages are never
    truncated, and tied paths are all kept. Rows are processed independently, so duplicates are
    preserved and empty input yields empty output. Other columns pass through unchanged, except that
    an existing ``text`` column is overwritten.
    """

    @arrow_udf("string")
    def extract_text_udf(html_batch: pa.Array) -> pa.Array:
        return pa.array(
            [extract_page_text(html.as_py(), threshold) for html in html_batch],
            pa.string(),
        )

    return pages.withColumn(
        "text", extract_text_udf(expr("make_valid_utf8(coalesce(html, ''))"))
    )


def extract_page_text(html: str, threshold: float = THRESHOLD) -> str:
    """Extract the main text of a single page. See ``extract_main_text``."""
    page = parse_page(html)
    boilerplate_paths = _find_boilerplate_paths(page)
    blocks = [
        (path, text) for path, text in page.blocks if path not in boilerplate_paths
    ]
    scores = _fused_ratios(blocks)
    if not scores:
        return ""
    scores = _penalize_outside_article(page.paths, scores)
    smoothed = _smooth_scores(page.paths, scores)
    cutoff = threshold * max(scores.values())
    return "\n".join(text for path, text in blocks if smoothed[path] >= cutoff)


def _find_boilerplate_paths(page: Page) -> set[TagPath]:
    """Return the paths marked as boilerplate (menus, ads, forms, etc.) and their descendants.

    An element that contains ``<main>`` is treated as a page wrapper, regardless of its markers. So
    is a form, div or article that contains both an ``<h1>`` and most of the page's text.
    """
    text_lengths = Counter()
    subtree_tags = defaultdict(set)
    for path, text in page.blocks:
        text_lengths[path] += len(text)
    for path in reversed(page.paths[1:]):
        text_lengths[path.parent] += text_lengths[path]
        subtree_tags[path] |= {path.tag} & {"main", "h1"}
        subtree_tags[path.parent] |= subtree_tags[path]
    boilerplate_paths = set()
    for path in page.paths[1:]:
        has_main_content = (
            "h1" in subtree_tags[path]
            and 2 * text_lengths[path] > text_lengths[page.paths[0]]
        )
        is_wrapper = "main" in subtree_tags[path] or (
            has_main_content and path.tag in ("form", "div", "article")
        )
        if path.parent in boilerplate_paths or (path.furniture and not is_wrapper):
            boilerplate_paths.add(path)
    return boilerplate_paths


def _fused_ratios(blocks: list[tuple[TagPath, str]]) -> dict[TagPath, float]:
    """Score each path by the geometric mean of its total text length and punctuation per block."""
    block_counts = Counter()
    text_lengths = Counter()
    punct_counts = Counter()
    for path, text in blocks:
        if path.tag != "a":
            block_counts[path] += 1
            text_lengths[path] += len(text)
            punct_counts[path] += len(_PUNCTUATION.findall(text))
    return {
        path: math.sqrt(
            text_lengths[path] * (punct_counts[path] + 1) / block_counts[path]
        )
        for path in block_counts
    }


def _penalize_outside_article(
    paths: list[TagPath], scores: dict[TagPath, float]
) -> dict[TagPath, float]:
    """Down-weight paths outside the main content to suppress unmarked comments and teasers.

    The main content is the headline's nearest container that reaches ``_MIN_ARTICLE_SHARE`` of the
    highest score, falling back to the whole page. It is narrowed to its ``<article>`` elements if
    they also reach that share. A path that clearly outscores the main content is still kept,
    because the headline is not always a reliable signal.
    """
    min_score = _MIN_ARTICLE_SHARE * max(scores.values())
    subtree_max = defaultdict(float)
    for path in reversed(paths[1:]):
        subtree_max[path] = max(
            subtree_max[path], scores.get(path, 0) * (path.tag != "h1")
        )
        subtree_max[path.parent] = max(subtree_max[path.parent], subtree_max[path])
    container = max(
        (path for path in scores if path.tag == "h1"), key=scores.get, default=paths[0]
    )
    while container.parent and subtree_max[container] < min_score:
        container = container.parent
    content_paths = {container}
    for path in paths:
        if path.parent in content_paths:
            content_paths.add(path)
    if any(
        path.in_article and subtree_max[path] >= min_score for path in content_paths
    ):
        content_paths = {path for path in content_paths if path.in_article}
    return {
        path: score * (1 if path in content_paths else _OUTWARD_DECAY)
        for path, score in scores.items()
    }


def _smooth_scores(
    paths: list[TagPath], scores: dict[TagPath, float]
) -> dict[TagPath, float]:
    """Average each path's score with the highest score propagated to it through the tree."""
    propagated = defaultdict(float)
    for path in reversed(paths[1:]):
        outward_score = propagated[path] * (
            1 if path.parent.in_article else _OUTWARD_DECAY
        )
        propagated[path.parent] = max(
            propagated[path.parent], scores.get(path, 0), outward_score
        )
    for path in paths[1:]:
        parent_score = max(propagated[path.parent], scores.get(path.parent, 0))
        propagated[path] = max(propagated[path], parent_score * _inward_decay(path))
    base_scores = defaultdict(float, scores)
    return {
        path: (base_scores[path] + max(base_scores[path], propagated[path])) / 2
        for path in paths
    }


def _inward_decay(path: TagPath) -> float:
    """Return the multiplier for a score propagated to ``path`` from its parent."""
    if path.tag == "a":
        return 1 if path.parent.tag == "p" or path.parent.tag in HEADING_TAGS else 0
    if path.tag == "h1":
        # A headline is often one level above its paragraphs' container, so undo one decay step.
        return 1 / _OUTWARD_DECAY
    return _CONTAINER_DECAY if path.tag == "div" else 1
