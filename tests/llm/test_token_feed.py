"""Tests for change feed processing against a full recount of the current documents."""

import pytest
from pyspark.errors import StreamingQueryException

from subtide.llm import token_feed
from subtide.llm.token_counts import WHITESPACE_TOKENIZER, TokenLedger
from subtide.llm.token_feed import commit_changes, build_ledger_writer
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpora import with_conflicting_columns
from tests.llm.test_token_counts import compute_expected_token_counts

CHANGES_SCHEMA = "doc_id bigint, text string, lang string, source string, version int, deleted boolean"


def test_applies_latest_change_per_document(spark, tmp_path):
    latest = [(1, "a b c", "en", "web", 2, None), (2, None, None, None, None, False)]
    latest.append((3, "back again", "de", "web", 5, False))
    outdated = [(1, "a", "fr", "web", 1, False), (1, "a", "fr", "web", None, True)]
    outdated += [(3, None, None, None, 4, True), (None, "no id", "en", "web", 1, False)]
    version_ties = [(4, "gone", "en", "web", 1, False), (4, None, None, None, 1, True)]
    changes = with_conflicting_columns(
        spark.createDataFrame(latest * 2 + outdated + version_ties, CHANGES_SCHEMA)
    )
    ledger = TokenLedger(spark, str(tmp_path))
    assert commit_changes(ledger, 0, changes, [WHITESPACE_TOKENIZER])
    assert not commit_changes(ledger, 0, changes, [WHITESPACE_TOKENIZER])
    assert commit_changes(ledger, 1, changes.limit(0), [WHITESPACE_TOKENIZER])
    assert_same_rows(
        collect_tuples(ledger.totals()),
        compute_expected_token_counts([row[:4] for row in latest]),
    )


def test_stream_failure_after_commit_applies_batch_exactly_once(
    spark, tmp_path, monkeypatch
):
    feed_path = f"{tmp_path}/feed"
    ledger_path = f"{tmp_path}/ledger"

    def append_and_process(*rows: tuple) -> None:
        spark.createDataFrame(rows, CHANGES_SCHEMA).coalesce(1).write.parquet(
            feed_path, mode="append"
        )
        writer = build_ledger_writer(
            spark.readStream.schema(CHANGES_SCHEMA).parquet(feed_path),
            ledger_path,
            [WHITESPACE_TOKENIZER],
        )
        writer.trigger(availableNow=True).start().awaitTermination()

    def commit_then_fail(*args):
        commit_changes(*args)
        raise RuntimeError("stopped")

    initial_rows = [(n, "a b", "en", "web", 1, False) for n in range(3)]
    with monkeypatch.context() as patch, pytest.raises(
        StreamingQueryException, match="stopped"
    ):
        patch.setattr(token_feed, "commit_changes", commit_then_fail)
        append_and_process(*initial_rows)
    updated_row = (1, "a b c d", "de", "web", 2, False)
    append_and_process(updated_row, (2, None, None, None, 2, True))
    ledger = TokenLedger(spark, ledger_path)
    assert_same_rows(
        collect_tuples(ledger.totals()),
        compute_expected_token_counts([initial_rows[0][:4], updated_row[:4]]),
    )
    assert ledger.entries().count() == 6
