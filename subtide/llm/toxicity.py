"""Score documents for toxicity and filter them with per-language thresholds.

A ``TextCnn`` classifier is trained in a single task on a bounded sample of labelled documents, then
broadcast so that full texts can be scored without a shuffle. Scores depend only on the text; the
language only determines which threshold applies.
"""

from collections.abc import Iterator
from functools import partial

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql.functions import arrow_udf, coalesce, col, expr, lit, xxhash64

from subtide.functions.columns import alias_exprs, unique_column_name, with_columns
from subtide.llm.corpus import SAFE_TEXT
from subtide.llm.id_sets import keep_listed
from subtide.llm.text_cnn import TextCnn, train
from subtide.llm.words import hash_terms, split_batches
from subtide.operators.lookups import materialize_lookup

DEFAULT_THRESHOLD = 0.7
MAX_TRAINING_ROWS = 20_000
MAX_TRAINING_WORDS = 12_000_000
MIN_CALIBRATION_ROWS = 20

_BATCH_BYTES = 1 << 20


def fit_classifier(
    docs: DataFrame,
    labels: DataFrame,
    max_rows: int = MAX_TRAINING_ROWS,
    max_words: int = MAX_TRAINING_WORDS,
    seed: int = 0,
) -> TextCnn:
    """Train a classifier on a seeded sample of ``docs``, using ``labels`` (doc_id, toxic).

    Texts are never truncated, and each class is capped at half of ``max_rows`` and ``max_words``.
    Labels other than 0 and 1 are ignored, a document with conflicting labels is treated as toxic,
    and duplicate texts count once. Without toxic examples, all scores are low.
    """
    valid_labels = _clean_labels(labels).withColumn(
        "draw", xxhash64(lit(seed), "doc_id")
    )
    non_toxic, toxic = (
        valid_labels.filter(f"toxic = {label}").orderBy("draw").limit(max_rows // 2)
        for label in (0, 1)
    )
    model_rows = (
        docs.select("doc_id", "text")
        .join(materialize_lookup(non_toxic.union(toxic), "sampled-labels"), "doc_id")
        .selectExpr("draw", "toxic", f"{SAFE_TEXT} AS text")
        .mapInArrow(_encode_examples, "draw bigint, toxic int, words binary")
        .groupBy("toxic", "words")
        .agg(*alias_exprs(draw="min(draw)"))
        .repartition(1)
        .sortWithinPartitions("draw", "words")
        .mapInArrow(partial(_fit, max_words, seed), "weights binary")
        .collect()
    )
    # Spark skips the training task when it knows the sample is empty.
    return (
        TextCnn.from_bytes(model_rows[0].weights) if model_rows else train([], [], seed)
    )


def score_toxicity(docs: DataFrame, model: TextCnn) -> DataFrame:
    """Add a ``score`` column rating each document's text from 0 (non-toxic) to 1 (toxic).

    Null and empty texts are scored as having no words, and long texts are never truncated. Rows are
    scored independently, so identical texts get equal scores, duplicates are preserved and empty
    input yields empty output. An existing ``score`` column is overwritten; others pass through.
    """
    return docs.withColumn("score", _score(docs, model))


def calibrate_thresholds(
    scored: DataFrame, labels: DataFrame, min_rows: int = MIN_CALIBRATION_ROWS
) -> DataFrame:
    """Return (lang, threshold), minimizing misclassifications per language in steps of 0.01.

    ``scored`` has doc_id, lang and score; ``labels`` should be held out from training. Ties prefer
    the threshold closest to ``DEFAULT_THRESHOLD``, then the lower one. A null language forms its
    own group. Languages with fewer than ``min_rows`` labels in either class are omitted.
    """
    histogram = (
        scored.select("doc_id", "lang", "score")
        .join(_clean_labels(labels), "doc_id")
        .groupBy("lang", "toxic", *alias_exprs(percent="floor(score * 100)"))
        .agg(*alias_exprs(n="count(*)"))
    )
    distance_to_default = f"abs(cut - {round(DEFAULT_THRESHOLD * 100)})"
    return (
        with_columns(histogram, cut="explode(sequence(1, 99))")
        .groupBy("lang", "cut")
        .agg(
            *alias_exprs(
                errors="sum(IF((percent >= cut) = (toxic = 1), 0, n))",
                rarer_class="least(sum(n * toxic), sum(n * (1 - toxic)))",
            )
        )
        .filter(f"rarer_class >= {min_rows:d}")
        .groupBy("lang")
        .agg(
            *alias_exprs(
                threshold=f"min_by(cut, struct(errors, {distance_to_default}, cut)) / 100D"
            )
        )
    )


def fit_and_calibrate(docs: DataFrame, labels: DataFrame) -> tuple[TextCnn, DataFrame]:
    """Fit a model on an 80% split of the labels and calibrate thresholds on the full holdout."""
    is_holdout = expr("pmod(xxhash64('calibration', doc_id), 5) = 0")
    model = fit_classifier(docs, labels.filter(~is_holdout))
    holdout_labels = _clean_labels(labels.filter(is_holdout))
    holdout_docs = keep_listed(docs.select("doc_id", "lang", "text"), holdout_labels)
    return model, calibrate_thresholds(
        score_toxicity(holdout_docs, model), holdout_labels
    )


def with_threshold(
    docs: DataFrame, thresholds: DataFrame, output_col: str = "threshold"
) -> DataFrame:
    """Add the threshold for each document's language, falling back to ``DEFAULT_THRESHOLD``."""
    lang_col = unique_column_name(docs, "threshold_lang")
    threshold_col = unique_column_name(docs, "own_threshold")
    lookup = materialize_lookup(
        thresholds.select("lang", "threshold").toDF(lang_col, threshold_col),
        "thresholds",
    )
    return (
        docs.join(lookup, expr(f"lang <=> {lang_col}"), "left")
        .withColumn(output_col, coalesce(threshold_col, lit(DEFAULT_THRESHOLD)))
        .drop(lang_col, threshold_col)
    )


def drop_toxic(docs: DataFrame, model: TextCnn, thresholds: DataFrame) -> DataFrame:
    """Keep the documents that score below their language's threshold, preserving all columns."""
    threshold_col = unique_column_name(docs, "threshold")
    docs_with_threshold = with_threshold(docs, thresholds, threshold_col)
    return docs_with_threshold.filter(_score(docs, model) < col(threshold_col)).drop(
        threshold_col
    )


def _clean_labels(labels: DataFrame) -> DataFrame:
    valid_labels = labels.filter("doc_id IS NOT NULL AND toxic IN (0, 1)")
    return valid_labels.groupBy("doc_id").agg(
        *alias_exprs(toxic="CAST(max(toxic) AS INT)")
    )


def _encode(batch: pa.RecordBatch) -> Iterator[np.ndarray]:
    for chunk in split_batches([batch], _BATCH_BYTES):
        yield from (words.astype(np.uint32) for words in hash_terms(chunk["text"]))


def _encode_examples(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        words = pa.array([words.tobytes() for words in _encode(batch)], pa.binary())
        yield batch.drop_columns("text").append_column("words", words)


def _fit(
    max_words: int, seed: int, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    model = train(*_select_within_budget(batches, max_words), seed)
    yield pa.record_batch({"weights": [model.to_bytes()]})


def _select_within_budget(
    batches: Iterator[pa.RecordBatch], max_words: int
) -> tuple[list[np.ndarray], list[int]]:
    """Return the texts and labels that fit within a per-class budget of half of ``max_words``."""
    remaining_budget = [max_words // 2, max_words // 2]
    texts = []
    labels = []
    for batch in batches:
        for label, encoded in zip(batch["toxic"].to_pylist(), batch["words"]):
            words = np.frombuffer(encoded.as_py(), np.uint32)
            if len(words) <= remaining_budget[label]:
                remaining_budget[label] -= len(words)
                texts.append(words)
                labels.append(label)
    return texts, labels


def _score(docs: DataFrame, model: TextCnn) -> Column:
    broadcast_weights = docs.sparkSession.sparkContext.broadcast(model.to_bytes())

    @arrow_udf("double")
    def score_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        local_model = TextCnn.from_bytes(broadcast_weights.value)
        for texts in batches:
            scores = map(local_model.score, _encode(pa.record_batch({"text": texts})))
            yield pa.array(scores, pa.float64())

    return score_udf(expr(SAFE_TEXT))
