"""Test cross-entropy difference scoring against two pure-Python reference bigram models."""

import math
import re
import statistics
import subprocess
import sys
from collections import Counter, defaultdict
from itertools import pairwise

import pytest
from pyspark import cloudpickle

from subtide.llm import cross_entropy, queries
from subtide.llm.cross_entropy import BIGRAM_WEIGHT, score_documents
from tests.helpers import collect_tuples
from tests.llm.corpora import read_sample_rows, generate_text, with_conflicting_columns

SCHEMA = "doc_id bigint, text string, is_target boolean"


def compute_expected_scores(rows: list[tuple], min_count: int = 2) -> dict[int, tuple]:
    docs = [
        (n, re.findall(r"[^\W_]+", (text or "").lower()), bool(t))
        for n, text, t in rows
    ]
    target_counts = Counter(
        word for _, words, is_target in docs if is_target for word in words
    )
    unigrams = (Counter(), Counter())
    bigrams = (Counter(), Counter())
    doc_stats = []
    for doc_id, words, is_target in docs:
        tokens = [
            word if target_counts[word] >= min_count else "<unknown>" for word in words
        ] + ["</>"]
        doc_bigrams = Counter(pairwise(["</>", *tokens] if words else []))
        doc_stats.append((doc_id, doc_bigrams, (is_target, True)))
        for model in range(0 if is_target else 1, 2):
            unigrams[model].update(tokens if words else [])
            bigrams[model].update(doc_bigrams)
    vocab_size = sum(count >= min_count for count in target_counts.values()) + 2
    token_totals = [counts.total() for counts in unigrams]
    doc_sums = defaultdict(lambda: [0, 0, 0])
    for doc_id, doc_bigrams, in_training_set in doc_stats:
        doc_sums[doc_id][2] += doc_bigrams.total()
        for model in (0, 1):
            for (previous, word), count in doc_bigrams.items():
                held_out_count = count * in_training_set[model]
                bigram_prob = (bigrams[model][previous, word] - held_out_count) / max(
                    unigrams[model][previous] - held_out_count, 1
                )
                unigram_prob = (unigrams[model][word] + 1) / (
                    token_totals[model] + vocab_size
                )
                interpolated_prob = (
                    BIGRAM_WEIGHT * bigram_prob + (1 - BIGRAM_WEIGHT) * unigram_prob
                )
                doc_sums[doc_id][model] -= count * math.log2(interpolated_prob)
    return {
        doc_id: (
            (n, target_bits / n, general_bits / n, (target_bits - general_bits) / n)
            if n
            else (0, None, None, None)
        )
        for doc_id, (target_bits, general_bits, n) in doc_sums.items()
        if doc_id is not None
    }


def assert_scores(result, expected: dict[int, tuple]) -> None:
    rows = collect_tuples(result)
    assert sorted(row[0] for row in rows) == sorted(expected)
    for doc_id, *metrics in rows:
        assert tuple(metrics) == pytest.approx(expected[doc_id], abs=1e-5)


def test_job_matches_reference_models_and_favors_high_quality_documents(
    spark, sample_dir
):
    quality = {
        row["doc_id"]: row["quality"] for row in read_sample_rows(sample_dir, "labels")
    }
    docs = read_sample_rows(sample_dir, "documents")
    result = queries.quality_cross_entropy(spark, sample_dir)
    expected = compute_expected_scores(
        [(d["doc_id"], d["text"], quality.get(d["doc_id"])) for d in docs]
    )
    assert_scores(result, expected)
    low_quality, high_quality = (
        [expected[n][3] for n in quality if quality[n] == label] for label in (0, 1)
    )
    assert statistics.median(high_quality) < statistics.median(low_quality)


def test_scores_are_unchanged_when_most_bigrams_use_block_lookup(spark, sample_dir):
    docs = read_sample_rows(sample_dir, "documents")[:400]
    rows = [(doc["doc_id"], doc["text"], doc["lang"] == "en") for doc in docs]
    result = score_documents(
        spark.createDataFrame(rows, SCHEMA), max_broadcast_bigrams=100
    )
    assert_scores(result, compute_expected_scores(rows))


@pytest.mark.parametrize("max_broadcast_words", [0, 50])
def test_preserves_word_counts_beyond_broadcast_limit(
    spark, sample_dir, max_broadcast_words
):
    docs = read_sample_rows(sample_dir, "documents")[:400]
    rows = [(doc["doc_id"], doc["text"], doc["lang"] == "en") for doc in docs]
    df = spark.createDataFrame(rows, SCHEMA)
    result = score_documents(
        df, "is_target", max_broadcast_words, max_broadcast_bigrams=100
    )
    assert_scores(result, compute_expected_scores(rows))


@pytest.mark.parametrize("max_broadcast_words", [100, 3])
def test_handles_edge_case_rows(spark, max_broadcast_words):
    rows = [
        *[(1, "The cat sat; the CAT ran.", True)] * 2,
        (None, "the dog sat — naïve dog", True),
        (2, "the cat sat", False),
        (3, "buy now buy now", None),
        (3, "the same id", False),
        (4, None, True),
        (5, "...", False),
        (6, "the cat " * 40_000 + generate_text(1, 20_000), False),
    ]
    docs = with_conflicting_columns(spark.createDataFrame(rows, SCHEMA))
    large_data_options = {"max_broadcast_bigrams": 3, "tokens_per_block": 2_000}
    result = score_documents(
        docs, max_broadcast_words=max_broadcast_words, **large_data_options
    )
    assert_scores(result, compute_expected_scores(rows))


@pytest.mark.parametrize(
    "rows", [[], [(1, None, True)], [(1, "no target", False)]], ids=str
)
def test_handles_input_without_words_or_target_documents(spark, rows):
    assert_scores(
        score_documents(spark.createDataFrame(rows, SCHEMA)),
        compute_expected_scores(rows),
    )


def test_models_unpickle_without_package_installed(tmp_path):
    command = [
        sys.executable,
        "-I",
        "-c",
        "import pickle, sys; pickle.load(sys.stdin.buffer)",
    ]
    subprocess.run(
        command,
        input=cloudpickle.dumps(cross_entropy._Models),
        cwd=tmp_path,
        check=True,
    )
