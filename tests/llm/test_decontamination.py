"""Test benchmark decontamination against a brute-force n-gram search."""

import re

import pytest

from subtide.llm import queries, queries_sql
from subtide.llm.decontamination import (
    drop_contaminated,
    find_contamination,
    remove_contaminated_passages,
)
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpora import (
    assert_keeps_columns,
    assert_matches_sql,
    documents,
    ascii_lower,
    generate_text,
)

QUESTION = "What is the boiling point of water at 2000 metres above sea level?"
BENCHMARK_ITEMS = [
    (2, QUESTION),
    (10, f"Quiz: {QUESTION}"),
    (3, "Élan vital"),
    (4, "zugzwang"),
    (None, "nameless item"),
    (5, None),
    (6, "?!"),
    (2, QUESTION),
]
DOCS = [
    (1, f"Intro. {QUESTION.upper()} Outro."),
    (2, "what_is the\nboiling--point of\x00water (at) 2000 metres, they asked"),
    (3, "What is the boiling point of water at 2000 feet"),
    (4, "élan vital is not Élan VITAL"),
    (5, "zugzwangs and zugzwang, zugzwang"),
    (5, "zugzwangs and zugzwang, zugzwang"),
    (5, "the same id with a clean text"),
    (None, "a nameless item here"),
    (None, "clean"),
    (6, "an opening that the text cuts short: what is the"),
    (7, None),
    (8, ""),
    (9, f"{generate_text(1, 60_000)} {QUESTION}"),
]


@pytest.fixture
def benchmark(spark):
    return spark.createDataFrame(BENCHMARK_ITEMS, "item_id bigint, text string")


def compute_expected_contamination(text: str | None) -> tuple[int, int, list[int]]:
    def tokenize(value: str | None) -> list[str]:
        return re.findall(r"[0-9a-z\x80-\U0010ffff]+", ascii_lower(value))

    words = tokenize(text)
    matched_positions = set()
    matched_ids = set()
    for item_id, item_words in (
        (item_id, tokenize(item_text)) for item_id, item_text in BENCHMARK_ITEMS
    ):
        ngrams = (
            [
                item_words[start : start + 10]
                for start in range(max(len(item_words) - 9, 1))
            ]
            if item_words
            else []
        )
        for ngram in ngrams:
            for start in range(len(words)):
                if words[start : start + len(ngram)] == ngram:
                    matched_positions.update(range(start, start + len(ngram)))
                    matched_ids.add(item_id)
    return len(words), len(matched_positions), sorted(matched_ids - {None})


@pytest.mark.parametrize(
    "max_broadcast_bytes", [1 << 20, 500], ids=["one scan", "several"]
)
def test_contamination_matches_brute_force_search(
    spark, benchmark, max_broadcast_bytes
):
    result = find_contamination(
        documents(spark, DOCS), benchmark, 10, max_broadcast_bytes
    )
    expected = [
        (doc_id, *compute_expected_contamination(text)) for doc_id, text in DOCS
    ]
    assert_same_rows(
        collect_tuples(result, "doc_id", "n_words", "n_hit", "items"), expected
    )


def test_removes_contaminated_documents_or_passages(spark, benchmark):
    docs = documents(spark, DOCS)
    filtered = drop_contaminated(docs, benchmark)
    assert_keeps_columns(filtered, docs)
    assert_same_rows(
        collect_tuples(filtered, "doc_id", "text"),
        [d for d in DOCS if not compute_expected_contamination(d[1])[1]],
    )

    cleaned = remove_contaminated_passages(docs, benchmark)
    assert_keeps_columns(cleaned, docs)
    rows = collect_tuples(cleaned, "doc_id", "text", "n_chars")
    assert len(rows) == len(DOCS) and not any(
        compute_expected_contamination(text)[1] for _, text, _ in rows
    )
    assert {(1, "Intro. Outro.", 13), (2, "they asked", 10), (7, None, None)} <= set(
        rows
    )


def test_handles_empty_tables(spark, benchmark):
    assert find_contamination(documents(spark, []), benchmark).isEmpty()
    assert (
        drop_contaminated(documents(spark, DOCS[:3]), benchmark.limit(0)).count() == 3
    )


def test_job_matches_reference_sql_without_python_udfs(spark, sample_dir, capsys):
    result = queries.benchmark_overlap(spark, sample_dir)
    assert_matches_sql(result, sample_dir, queries_sql.BENCHMARK_OVERLAP)
    result.explain()
    assert not re.search("Python|Arrow|SortMergeJoin", capsys.readouterr().out)
