"""Test near-duplicate grouping against brute-force pairwise Jaccard similarity."""

import itertools
import random

import numpy as np
import pytest

from subtide.llm import near_duplicates, queries, queries_sql, superminhash
from subtide.llm.components import connected_components
from subtide.llm.near_duplicates import drop_near_duplicates, find_near_duplicates
from subtide.operators import lookups
from tests.helpers import assert_same_rows, settings, collect_tuples
from tests.llm.corpora import (
    assert_keeps_columns,
    assert_matches_sql,
    documents,
    ascii_lower,
    generate_words,
    split_words,
    generate_text,
)


def compute_expected_components(nodes, edges) -> dict[int, int]:
    components = {node: {node} for node in nodes}
    for a, b in edges:
        if components[a] is not components[b]:
            merged = components[a] | components[b]
            components.update(dict.fromkeys(merged, merged))
    return {node: min(component) for node, component in components.items()}


def deduplicate_pairwise(texts: dict[int, str | None]) -> list[tuple]:
    shingles = {}
    for doc_id, text in texts.items():
        words = split_words(ascii_lower(text))
        shingles[doc_id] = {
            tuple(words[start : start + 5]) for start in range(max(len(words) - 4, 1))
        } - {()}
    edges = (
        (a, b)
        for a, b in itertools.combinations(shingles, 2)
        if shingles[a]
        and 100 * len(shingles[a] & shingles[b]) >= 75 * len(shingles[a] | shingles[b])
    )
    component_ids = compute_expected_components(shingles, edges)
    return [
        (
            doc_id,
            len(shingles[doc_id]),
            component_ids[doc_id],
            component_ids[doc_id] == doc_id,
        )
        for doc_id in shingles
    ]


def generate_colliding_texts() -> dict[int, str | None]:
    """Generate texts with many LSH bucket collisions and similarities above and below the threshold."""
    rng = random.Random(5)
    boilerplate = generate_words(1, 60)
    original = generate_words(2, 90)
    window_source = generate_words(3, 500)
    word_lists = [
        boilerplate + generate_words(100 + n, rng.randint(4, 40)) for n in range(120)
    ]
    for _ in range(150):
        deleted_positions = set(rng.sample(range(90), rng.randint(1, 4)))
        word_lists.append(
            [
                word
                for position, word in enumerate(original)
                if position not in deleted_positions
            ]
        )
    word_lists += [window_source[start : start + 74] for start in range(0, 400, 10)]
    word_lists += [
        generate_words(4, 74),
        generate_words(4, 85)[11:],
        generate_words(5, 70_000),
        generate_words(5, 69_000),
    ]
    texts = [" ".join(words) for words in word_lists]
    texts += [None, None, "", " \n", "Two Words", "two\twords ", "two", "É x", "é x"]
    texts += ["a " * 9, "a " * 5]
    return dict(zip(rng.sample(range(-50, 1000), len(texts)), texts))


@pytest.mark.parametrize("broadcasts", [True, False], ids=["small", "as if large"])
def test_groups_match_pairwise_comparison(spark, monkeypatch, broadcasts):
    texts = generate_colliding_texts()
    if not broadcasts:
        monkeypatch.setattr(lookups, "MAX_BROADCAST_FILE_BYTES", -1)
    with settings(
        spark, {} if broadcasts else {"spark.sql.autoBroadcastJoinThreshold": "-1"}
    ):
        groups = find_near_duplicates(documents(spark, texts.items()))
    actual = collect_tuples(groups, "doc_id", "n_shingles", "component_id", "kept")
    assert_same_rows(actual, deduplicate_pairwise(texts))


def test_similar_texts_below_threshold_avoid_all_pairs_verification(spark, monkeypatch):
    rng = random.Random(2)
    texts = {}
    pair_counts = []
    original_verify = near_duplicates._verified
    for doc_id in range(400):
        words = generate_words(1, 130)
        for position in rng.sample(range(130), 3):
            words[position] = f"edit{doc_id}"
        texts[doc_id] = " ".join(words)

    def count_and_verify(pairs, *args):
        pair_counts.append(pairs.count())
        return original_verify(pairs, *args)

    monkeypatch.setattr(near_duplicates, "_verified", count_and_verify)
    groups = find_near_duplicates(documents(spark, texts.items()))
    assert_same_rows(
        collect_tuples(groups.drop("text_hash", "rows")), deduplicate_pairwise(texts)
    )
    assert sum(pair_counts) < 20 * len(texts)


def test_job_matches_reference_sql(spark, sample_dir):
    groups = queries.near_duplicate_groups(spark, sample_dir)
    assert_matches_sql(groups, sample_dir, queries_sql.NEAR_DUPLICATE_GROUPS)


def test_keeps_one_row_per_group(spark):
    text_a = generate_text(1, 100)
    text_b = generate_text(2, 100)
    expected = [
        (1, text_a),
        (3, text_b),
        (5, None),
        (6, None),
        (None, text_a),
        (None, text_a),
    ]
    docs = documents(
        spark, [*expected, (2, f"{text_a} more"), (3, text_b), (4, text_b), (4, text_b)]
    )
    deduped = drop_near_duplicates(docs)
    assert_keeps_columns(deduped, docs)
    assert_same_rows(collect_tuples(deduped, "doc_id", "text"), expected)


def test_empty_input_returns_no_groups(spark):
    assert find_near_duplicates(documents(spark, [])).collect() == []


def test_merges_components_across_tasks(spark):
    nodes = random.Random(1).sample(range(400), 400)
    edges = [
        *itertools.pairwise(nodes[:200]),
        *((nodes[200], n) for n in nodes[201:350]),
    ]
    edges += [*zip(nodes[350::2], nodes[351::2]), (7, 7), edges[0]]
    result = connected_components(
        spark.createDataFrame(edges, "a bigint, b bigint"), 80
    )
    assert_same_rows(
        collect_tuples(result), compute_expected_components(range(400), edges).items()
    )


def test_early_termination_does_not_change_signatures():
    elements = np.random.default_rng(0).integers(0, 2**63, 900).astype(np.uint64)
    # A singleton set must process all its ranks, so it cannot terminate early.
    singleton_sigs = superminhash.compute_signatures(
        np.split(elements, len(elements)), 128
    )
    assert (np.sort(singleton_sigs >> 48) == np.arange(128)).all()
    set_sigs = superminhash.compute_signatures(
        [elements[:7], elements[:0], elements], 128
    )
    assert (set_sigs[0] == singleton_sigs[:7].min(axis=0)).all() and (
        set_sigs[2] == singleton_sigs.min(axis=0)
    ).all()


def test_estimates_have_lower_variance_than_independent_hashes():
    unions = np.random.default_rng(1).integers(0, 2**63, (1000, 60)).astype(np.uint64)
    left, right = (
        superminhash.compute_signatures(list(s), 128)
        for s in (unions[:, :45], unions[:, 15:])
    )
    estimates = (left == right).mean(axis=1)
    assert estimates.mean() == pytest.approx(0.5, abs=0.005)
    assert estimates.var() < 0.6 * (0.5 * 0.5 / 128)
