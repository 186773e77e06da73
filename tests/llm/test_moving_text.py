"""Test how document text is shuffled when the other side of a join is too large to broadcast."""

import re

import pytest
from pyspark.sql import DataFrame

from subtide.llm import queries
from subtide.llm.corpus import ROW_KEY_EXPRS, join_annotations
from subtide.llm.near_duplicates import drop_near_duplicates
from subtide.operators import lookups
from tests.helpers import (
    LARGE_DATA_SETTINGS,
    assert_same_rows,
    settings,
    collect_tuples,
)
from tests.llm.corpora import assert_keeps_columns, documents, generate_text


@pytest.fixture(autouse=True)
def at_most_twenty_rows_are_broadcast(spark, monkeypatch):
    monkeypatch.setattr(lookups, "MAX_BROADCAST_ROWS", 20)
    monkeypatch.setattr(lookups, "_TOO_SMALL_TO_COUNT_BYTES", 0)
    with settings(spark, LARGE_DATA_SETTINGS):
        yield


def get_shuffled_columns(df: DataFrame, capsys) -> set[str]:
    df.explain("formatted")
    exchange_inputs = re.findall(
        r"\) Exchange\nInput \[\d+\]: \[(.*)\]", capsys.readouterr().out
    )
    return set(re.findall(r"(\w+)#", " ".join(exchange_inputs)))


@pytest.mark.parametrize(
    "report", [queries.benchmark_overlap, queries.document_licenses]
)
def test_reports_do_not_shuffle_text(spark, sample_dir, capsys, report):
    shuffled_columns = get_shuffled_columns(report(spark, sample_dir), capsys)
    assert "doc_id" in shuffled_columns and "text" not in shuffled_columns


def test_drops_many_duplicates_without_shuffle(spark, capsys):
    deduped = drop_near_duplicates(
        documents(spark, [(n, generate_text(n % 3, 20)) for n in range(300)])
    )
    assert not get_shuffled_columns(deduped, capsys)
    assert_same_rows(collect_tuples(deduped, "doc_id"), [(0,), (1,), (2,)])


def test_annotations_beyond_broadcast_limit_join_only_matching_rows(spark):
    expected = [(n, "wanted") for n in (None, *range(0, 300, 3))]
    docs = documents(spark, expected + [(n, "other") for n in (None, *range(300))])
    joined = join_annotations(
        docs, docs.filter("text = 'wanted'").selectExpr(*ROW_KEY_EXPRS), "inner"
    )
    assert_keeps_columns(joined, docs)
    assert_same_rows(collect_tuples(joined, "doc_id", "text"), expected)
