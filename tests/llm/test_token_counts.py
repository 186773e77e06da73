"""Tests for the token ledger against a full recount of the current documents."""

import os
from collections import Counter

import pytest
from pyspark.sql.functions import lit
from sentencepiece import SentencePieceProcessor
from tokenizers import Tokenizer

from subtide.llm import queries
from subtide.llm.token_counts import WHITESPACE_TOKENIZER, TokenLedger, count_tokens
from subtide.sources.files import Folder
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpora import documents, read_sample_rows, split_words, generate_text


def compute_expected_token_counts(rows: list[tuple]) -> list[tuple]:
    doc_counts, token_counts = Counter(), Counter()
    for _, text, lang, source in rows:
        doc_counts[source, lang] += 1
        token_counts[source, lang] += len(split_words(text))
    return [
        (*group, WHITESPACE_TOKENIZER, doc_counts[group], token_counts[group])
        for group in doc_counts
    ]


def test_counts_match_reference_tokenizers(spark):
    tokenizer_dir = os.environ["TOKENIZER_DIR"]
    byte_bpe = Tokenizer.from_file(f"{tokenizer_dir}/byte_bpe_50k.json")
    byte_bpe.encode_special_tokens = True
    sentencepiece_bpe = SentencePieceProcessor(
        model_file=f"{tokenizer_dir}/piece_bpe_32k.model"
    )
    texts = [None, "", "Grüße, 世界! <|endoftext|>\n", generate_text(1, 20_000)]
    files = ("byte_bpe_50k.json", "byte_bpe_50k.tiktoken", "piece_bpe_32k.model")
    counts = count_tokens(
        documents(spark, enumerate(texts)), [f"{tokenizer_dir}/{f}" for f in files]
    )
    expected = []
    for doc_id, text in enumerate(texts):
        expected += [(doc_id, "byte_bpe_50k", len(byte_bpe.encode(text or "")))] * 2
        expected += [
            (doc_id, "piece_bpe_32k", len(sentencepiece_bpe.encode(text or "")))
        ]
    actual = collect_tuples(
        counts, "doc_id", "substring_index(tokenizer, '@', 1)", "tokens", "tokenizer"
    )
    assert_same_rows([row[:3] for row in actual], expected)
    assert len({row[3] for row in actual}) == 3


def test_counts_very_long_whitespace_runs_and_words(spark):
    docs = documents(spark, [(1, "a" + " " * 1_200_000 + "b"), (2, "ab" * 50_000)])
    counts = dict(
        collect_tuples(
            count_tokens(docs, queries.standard_tokenizers()[1:]), "doc_id", "tokens"
        )
    )
    assert counts[1] == 1_200_001 and 0 < counts[2] <= 100_000


def test_commit_after_balance_snapshot_does_not_read_earlier_batches(
    spark, tmp_path, monkeypatch
):
    unchanged_rows = [(1, "a b", "en", "web"), (None, "no id", None, None)]
    earlier_batches = [
        [*unchanged_rows, (2, "c", "en", "web"), (3, "d", "en", "web")],
        [(2, "c c", "de", "web")],
    ]
    latest_batch = [(2, "c c c", "fr", "web"), (3, "", "en", "news")]
    ledger = TokenLedger(spark, str(tmp_path), balance_every=2)
    for batch_id, rows in enumerate(earlier_batches):
        ledger.commit(
            batch_id, count_tokens(documents(spark, rows), [WHITESPACE_TOKENIZER])
        )

    paths_read, original_read = [], ledger._read
    monkeypatch.setattr(
        ledger,
        "_read",
        lambda kind, paths: paths_read.extend(paths) or original_read(kind, paths),
    )
    ledger.commit(
        2, count_tokens(documents(spark, latest_batch), [WHITESPACE_TOKENIZER])
    )
    assert sorted(path.rpartition("/")[2] for path in paths_read) == [
        "balance",
        "totals",
    ]
    assert_same_rows(
        collect_tuples(ledger.totals()),
        compute_expected_token_counts(unchanged_rows + latest_batch),
    )


def test_totals_reflect_upserts_and_deletes(spark, tmp_path):
    def make_counts(rows: list[tuple]):
        return count_tokens(documents(spark, rows), [WHITESPACE_TOKENIZER])

    unchanged_rows = [
        (3, None, None, None),
        (None, "no id", "en", "web"),
        (5, "", "en", "web"),
    ]
    initial_rows = [
        (1, "a b c", "en", "web"),
        (2, "d e", "de", "news"),
        *[(4, "x", "en", "web")] * 2,
    ]
    upserts = [(1, "a", "fr", "web"), (6, "new one", "en", "web")]
    ledger = TokenLedger(spark, str(tmp_path / "a [ledger]"))
    assert ledger.totals().collect() == []
    assert ledger.commit(0, make_counts(initial_rows + unchanged_rows))
    deleted_ids = spark.createDataFrame(
        [(2,), (2,), (4,), (99,), (None,)], "doc_id bigint"
    )
    assert ledger.commit(5, make_counts(upserts), deleted_ids)
    assert not ledger.commit(5, make_counts(initial_rows))
    assert ledger.commit(6, make_counts([]), deleted_ids)
    assert_same_rows(
        collect_tuples(ledger.totals()),
        compute_expected_token_counts(unchanged_rows + upserts),
    )
    assert_same_rows(
        collect_tuples(ledger.totals(as_of_batch=4)),
        compute_expected_token_counts(initial_rows + unchanged_rows),
    )
    with pytest.raises(ValueError, match="too late"):
        ledger.commit(3, make_counts(initial_rows))

    ledger.commit(7, make_counts(upserts).withColumn("tokenizer", lit("newer")))
    by_tokenizer = ledger.totals().groupBy("tokenizer").sum("documents")
    assert dict(collect_tuples(by_tokenizer)) == {WHITESPACE_TOKENIZER: 5, "newer": 2}


def test_interrupted_commit_can_be_retried(spark, sample_dir, tmp_path, monkeypatch):
    def run_job():
        return queries.token_totals(
            spark, sample_dir, str(tmp_path), tokenizers=[WHITESPACE_TOKENIZER]
        )

    def interrupt(*_):
        raise InterruptedError

    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "add_marker", interrupt)
        run_job()
    assert TokenLedger(spark, str(tmp_path)).totals().isEmpty()
    run_job()
    rows = [
        tuple(doc.values())[:4] for doc in read_sample_rows(sample_dir, "documents")
    ]
    assert_same_rows(collect_tuples(run_job()), compute_expected_token_counts(rows))
