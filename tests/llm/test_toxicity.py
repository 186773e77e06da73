"""Tests for the toxicity classifier's accuracy on held-out data. The insults are made-up words."""

import random

import numpy as np
import pytest

from subtide.llm import queries, text_cnn, toxicity
from tests.helpers import collect_tuples
from tests.llm.corpora import (
    assert_keeps_columns,
    documents,
    generate_words,
    read_sample_rows,
    generate_text,
)

INSULTS = ("grobnak", "snerd", "blörf", "vunk")


def generate_toxic_text(seed: int) -> str:
    words = generate_words(seed, 40) + random.Random(seed).choices(INSULTS, k=2)
    return " ".join(random.Random(seed).sample(words, len(words)))


@pytest.fixture(scope="module")
def labelled(spark):
    rows = [
        (n, generate_toxic_text(n) if n % 4 == 0 else generate_text(n, 40))
        for n in range(200)
    ]
    rows += [(200, None), (201, ""), (None, "no id"), rows[0]]
    labels = [(n, int(n % 4 == 0)) for n in range(200)] + [
        (200, 0),
        (201, None),
        (None, 1),
        (0, 1),
    ]
    return documents(spark, rows), spark.createDataFrame(
        labels, "doc_id bigint, toxic int"
    )


@pytest.fixture(scope="module")
def model(labelled):
    return toxicity.fit_classifier(*labelled)


def test_toxicity_job_is_accurate_on_held_out_labels(spark, sample_dir):
    labels = {
        row["doc_id"]: row["toxic"] for row in read_sample_rows(sample_dir, "labels")
    }
    rows = queries.toxicity_scores(spark, sample_dir).collect()
    assert len(rows) == len(read_sample_rows(sample_dir, "documents"))
    assert all(
        0 <= row.score <= 1 and row.predicted == (row.score >= 0.7) for row in rows
    )
    held_out_rows = [row for row in rows if row.held_out and row.doc_id in labels]
    predictions_on_toxic = [
        row.predicted for row in held_out_rows if labels[row.doc_id]
    ]
    predictions_on_clean = [
        row.predicted for row in held_out_rows if not labels[row.doc_id]
    ]
    assert (
        np.mean(predictions_on_toxic) >= 0.5 and np.mean(predictions_on_clean) <= 0.02
    )


def test_drop_toxic_removes_only_documents_over_threshold(spark, model):
    long_text = generate_text(1, 100_000)
    clean_rows = [
        (1, None),
        (2, ""),
        (3, "?!"),
        (4, long_text),
        *[(None, generate_text(900, 30), None, None)] * 2,
    ]
    toxic_rows = [
        (5, generate_toxic_text(901)),
        (5, "“BLÖRF!” you Snerd."),
        (6, f"{long_text} grobnak vunk"),
    ]
    high_threshold_rows = [(7, generate_toxic_text(902), "xx", "web")]
    docs = documents(spark, clean_rows + toxic_rows + high_threshold_rows)
    thresholds = spark.createDataFrame([("xx", 1.1)], "lang string, threshold double")
    filtered_docs = toxicity.drop_toxic(docs, model, thresholds)
    assert_keeps_columns(filtered_docs, docs)
    assert collect_tuples(filtered_docs, "doc_id", "text") == [
        row[:2] for row in clean_rows + high_threshold_rows
    ]


def test_training_is_independent_of_partitioning(labelled, model):
    docs, labels = labelled
    retrained_model = toxicity.fit_classifier(
        docs.repartition(5), labels.repartition(2)
    )
    assert all(map(np.array_equal, model, retrained_model))


def test_training_sample_respects_row_and_word_limits(labelled, monkeypatch):
    def fake_train(texts, labels, seed) -> text_cnn.TextCnn:
        """Return a stub model that exposes the sample's labels and text lengths to the driver."""
        return text_cnn.TextCnn(labels, [len(text) for text in texts], [], [], [])

    monkeypatch.setattr(toxicity, "train", fake_train)
    labels, *_ = toxicity.fit_classifier(*labelled, max_rows=20)
    assert sorted(labels) == [0] * 10 + [1] * 10
    _, lengths, *_ = toxicity.fit_classifier(*labelled, max_words=500)
    assert 400 < sum(lengths) <= 500


def test_wide_filters_learn_word_order():
    rng = np.random.default_rng(0)

    def make_example(label: int) -> np.ndarray:
        words = rng.integers(10, 40, 12).astype(np.uint32)
        position = rng.integers(11)
        words[position : position + 2] = (1, 2) if label else (2, 1)
        return words

    labels = [0, 1] * 200
    model = text_cnn.train([make_example(label) for label in labels], labels)
    assert (
        np.mean([(model.score(make_example(label)) > 0.5) == label for label in labels])
        > 0.95
    )


def test_does_not_overfit_to_benign_words_in_toxic_near_duplicates():
    rng = np.random.default_rng(1)

    def make_example(*extra_words: int) -> np.ndarray:
        return np.array([*rng.integers(1_000, 9_000, 30), *extra_words], np.uint32)

    base_example = make_example(1, 2)
    toxic_examples = [make_example(*rng.integers(1, 21, 2)) for _ in range(150)]
    toxic_examples += [
        np.append(base_example, np.uint32(10_000 + n)) for n in range(100)
    ]
    model = text_cnn.train(
        toxic_examples + [make_example() for _ in range(250)], [1] * 250 + [0] * 250
    )
    assert model.score(base_example[:-2]) < 0.5 < model.score(make_example(1, 2))


def test_calibrated_thresholds_minimize_errors_per_language(spark):
    scores = {
        "low": (0.1, 0.405),
        "high": (0.855, 0.99),
        None: (0.2, 0.9),
        "few": (0.1, 0.2),
    }
    rows = [
        (lang, pair[toxic], toxic) for lang, pair in scores.items() for toxic in (0, 1)
    ]
    rows += [row for row in rows if row[0] != "few"]
    rows_with_ids = [(n, *row) for n, row in enumerate(rows)]
    labelled_scores = spark.createDataFrame(
        rows_with_ids, "doc_id bigint, lang string, score double, toxic int"
    )
    thresholds = toxicity.calibrate_thresholds(
        labelled_scores, labelled_scores, min_rows=2
    )
    assert dict(collect_tuples(thresholds)) == {"low": 0.4, "high": 0.86, None: 0.7}


def test_model_trained_without_labels_drops_no_documents(spark, labelled):
    docs, labels = labelled
    model, thresholds = toxicity.fit_and_calibrate(docs.limit(0), labels.limit(0))
    assert toxicity.drop_toxic(docs, model, thresholds).count() == docs.count()
    assert toxicity.score_toxicity(documents(spark, []), model).collect() == []
