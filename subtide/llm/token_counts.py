"""Incrementally maintain token totals by source, language and tokenizer version.

Each batch of changes is stored as signed entries: new counts are added, and the previous counts of
updated or deleted documents are retracted. The new totals are the previous totals plus these
entries, so only the texts in the batch need to be tokenized.
"""

import base64
import hashlib
import re
import uuid
from collections.abc import Callable, Iterator, Sequence
from functools import reduce
from pathlib import Path

import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql.functions import array, arrow_udf, expr, inline, lit, struct

from subtide.functions.columns import alias_exprs, with_columns
from subtide.llm.corpus import SAFE_TEXT, WORD_COUNT
from subtide.operators.lookups import materialize_lookup
from subtide.sources.files import Folder, escape_glob
from subtide.sources.scratch import store

# Built-in tokenizer that splits on ASCII whitespace and needs no vocabulary file.
WHITESPACE_TOKENIZER = "whitespace"
BALANCE_EVERY = 32

_DIMENSIONS = ("source", "lang", "tokenizer")
_TOTALS_SCHEMA = (
    "source string, lang string, tokenizer string, documents bigint, tokens bigint"
)
_ENTRIES_SCHEMA = f"doc_id bigint, {_TOTALS_SCHEMA}"
_CHANGE_TYPES = ("added", "retracted")
_COMMIT_MARKER = re.compile(r"_(batch-(\d+)-[0-9a-f]+)\.done")

# Pre-tokenization pattern that byte-level BPE uses to split text before applying merges.
_PRETOKENIZE_PATTERN = (
    r"""'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"""
)
# The pre-tokenizer's regex engine overflows at about a million consecutive whitespace characters.
_LONG_WHITESPACE_RUN = re.compile(r"(?<!\s)\s{100000,}")
_WHITESPACE_CHUNK_SIZE = 100_000


def count_tokens(
    docs: DataFrame, tokenizers: Sequence[str], keep: Sequence[str] = ()
) -> DataFrame:
    """Return (doc_id, source, lang, tokenizer, tokens) for each row of ``docs`` and each tokenizer.

    A tokenizer is ``WHITESPACE_TOKENIZER`` or the local path of a ``.tiktoken``, ``.json`` or
    ``.model`` vocabulary, which is broadcast. Its version combines the file name and a content
    hash, so a modified file gets separate totals. Special tokens are treated as ordinary text.

    Null and empty texts have 0 tokens, and long texts are never truncated. Rows are not
    deduplicated. Null ids, sources and languages are preserved. Other columns are dropped unless
    listed in ``keep``.
    """
    counts = []
    for tokenizer in dict.fromkeys(tokenizers):
        version, token_count = _build_token_counter(docs.sparkSession, tokenizer)
        counts.append(
            struct(lit(version).alias("tokenizer"), token_count.alias("tokens"))
        )
    return docs.select("doc_id", "source", "lang", *keep, inline(array(*counts)))


class TokenLedger:
    """A directory of committed batches, each storing its signed entries and the running totals.

    Each batch is written to a unique path and becomes visible once its commit marker exists, so an
    interrupted commit has no effect and is safe to retry. Concurrent writers are not supported.

    Every ``balance_every`` batches, a snapshot of per-document counts is written to ``balance``.
    Commits read only the latest snapshot and later batches, so cost does not grow with history.
    """

    def __init__(
        self, spark: SparkSession, path: str, balance_every: int = BALANCE_EVERY
    ):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._balance_every = balance_every

    def has(self, batch_id: int) -> bool:
        """Return whether ``batch_id`` has been committed."""
        return batch_id in self._batches()

    def commit(
        self,
        batch_id: int,
        counts: DataFrame | None = None,
        deleted: DataFrame | None = None,
    ) -> bool:
        """Commit a batch idempotently. Return False without writing if it was already committed.

        ``counts``, from ``count_tokens``, is upserted by (doc_id, tokenizer), which also updates
        source and language. ``deleted`` (doc_id) removes documents for all tokenizers before the
        upserts are applied. Batch ids must increase monotonically, as in ``foreachBatch``.

        Unknown and duplicate deletes are no-ops. Rows that share a doc_id within a batch are all
        counted, and are later updated or deleted together. Rows with a null id are never retracted.
        """
        batches = self._batches()
        if batch_id in batches:
            return False
        if batch_id < max(batches, default=0):
            raise ValueError(f"Batch {batch_id} comes too late; ids must rise from 0.")
        name = f"batch-{batch_id:012d}-{uuid.uuid4().hex}"
        try:
            self._write_batch(f"{self._folder.path}/{name}", counts, deleted)
        except BaseException:
            self._folder.remove(name)
            raise
        self._folder.add_marker(f"_{name}.done")
        return True

    def totals(self, as_of_batch: int | None = None) -> DataFrame:
        """Return document and token totals by source, lang and tokenizer as of a batch.

        Defaults to the latest batch. Null sources and languages form their own groups. Groups with
        no documents are omitted.
        """
        batches = self._batches()
        batch_ids = [n for n in batches if as_of_batch is None or n <= as_of_batch]
        return self._read(
            _TOTALS_SCHEMA, [f"{batches[max(batch_ids)]}/totals"] if batch_ids else []
        )

    def entries(self) -> DataFrame:
        """Return all committed signed entries. A document's entries sum to its current count."""
        names = self._batches().values()
        return self._read(
            _ENTRIES_SCHEMA,
            [
                f"{name}/{change_type}"
                for name in names
                for change_type in _CHANGE_TYPES
            ],
        )

    def _write_batch(
        self, path: str, counts: DataFrame | None, deleted: DataFrame | None
    ) -> None:
        if counts is None:
            counts = self._read(_ENTRIES_SCHEMA, [])
        exprs = (
            "CAST(doc_id AS BIGINT)",
            *_DIMENSIONS,
            "1L AS documents",
            "CAST(tokens AS LONG)",
        )
        added = store(counts.selectExpr(*exprs), f"{path}/added")
        prior_entries, batches_since_snapshot = self._since_balance()
        retracted = store(
            self._retractions(prior_entries, added, deleted), f"{path}/retracted"
        )
        inputs = [self.totals(), added.drop("doc_id"), retracted.drop("doc_id")]
        _net_totals(reduce(DataFrame.unionByName, inputs), _DIMENSIONS).write.parquet(
            f"{path}/totals"
        )
        if batches_since_snapshot + 1 >= self._balance_every:
            entries = reduce(DataFrame.unionByName, [prior_entries, added, retracted])
            _net_totals(entries, ("doc_id", *_DIMENSIONS)).write.parquet(
                f"{path}/balance"
            )

    def _since_balance(self) -> tuple[DataFrame, int]:
        """Return the latest snapshot plus later entries, and the number of batches since it."""
        snapshot_paths, delta_batches = [], []
        for _, name in sorted(self._batches().items(), reverse=True):
            if self._folder.has(f"{name}/balance"):
                snapshot_paths.append(f"{name}/balance")
                break
            delta_batches.append(name)
        tables = snapshot_paths + [
            f"{name}/{change_type}"
            for name in delta_batches
            for change_type in _CHANGE_TYPES
        ]
        return self._read(_ENTRIES_SCHEMA, tables), len(delta_batches)

    def _retractions(
        self, entries: DataFrame, added: DataFrame, deleted: DataFrame | None
    ) -> DataFrame:
        """Return the negated current counts in ``entries`` for updated or deleted documents."""
        if not self._batches():
            return entries
        changed_keys = added.selectExpr("doc_id AS id", "tokenizer AS only")
        if deleted is not None:
            changed_keys = changed_keys.union(
                deleted.selectExpr("CAST(doc_id AS BIGINT)", "NULL")
            )
        superseded_entries = entries.join(
            materialize_lookup(changed_keys.distinct(), "touched-documents"),
            expr("doc_id = id AND (only IS NULL OR only = tokenizer)"),
            "left_semi",
        )
        current_counts = _net_totals(superseded_entries, ("doc_id", *_DIMENSIONS))
        return with_columns(current_counts, documents="-documents", tokens="-tokens")

    def _batches(self) -> dict[int, str]:
        markers = filter(None, map(_COMMIT_MARKER.fullmatch, self._folder.names()))
        return {int(marker[2]): marker[1] for marker in markers}

    def _read(self, schema: str, tables: list[str]) -> DataFrame:
        paths = (escape_glob(f"{self._folder.path}/{table}") for table in tables)
        return self._spark.read.schema(schema).parquet(*paths)


def _net_totals(entries: DataFrame, keys: Sequence[str]) -> DataFrame:
    sums = alias_exprs(documents="sum(documents)", tokens="sum(tokens)")
    return entries.groupBy(*keys).agg(*sums).filter("documents != 0")


def _build_token_counter(spark: SparkSession, tokenizer: str) -> tuple[str, Column]:
    """Return the tokenizer's version and an expression that counts the tokens in ``text``."""
    if tokenizer == WHITESPACE_TOKENIZER:
        return WHITESPACE_TOKENIZER, expr(WORD_COUNT)
    file = Path(tokenizer)
    loaders = {
        ".tiktoken": _load_tiktoken,
        ".json": _load_tokenizer_json,
        ".model": _load_sentencepiece,
    }
    if file.suffix not in loaders:
        raise ValueError(f"{file.name} is not one of {', '.join(loaders)}.")
    load = loaders[file.suffix]
    content = file.read_bytes()
    broadcast_vocab = spark.sparkContext.broadcast(content)

    @arrow_udf("bigint")
    def count_udf(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        count = load(broadcast_vocab.value)
        for texts in batches:
            yield pa.array([count(text.as_py()) for text in texts], pa.int64())

    return f"{file.stem}@{hashlib.sha256(content).hexdigest()[:12]}", count_udf(
        expr(SAFE_TEXT)
    )


def _load_tiktoken(content: bytes) -> Callable[[str], int]:
    import tiktoken

    lines = map(bytes.split, content.splitlines())
    ranks = {base64.b64decode(token): int(rank) for token, rank in lines}
    encoding = tiktoken.Encoding(
        "ranks", pat_str=_PRETOKENIZE_PATTERN, mergeable_ranks=ranks, special_tokens={}
    )

    def count(text: str) -> int:
        whitespace_runs = (
            _LONG_WHITESPACE_RUN.finditer(text)
            if len(text) > _WHITESPACE_CHUNK_SIZE
            else ()
        )
        bounds = [
            0,
            *(
                pos
                for run in whitespace_runs
                for pos in range(*run.span(), _WHITESPACE_CHUNK_SIZE)
            ),
            len(text),
        ]
        return sum(
            len(encoding.encode_ordinary(text[a:b])) for a, b in zip(bounds, bounds[1:])
        )

    return count


def _load_tokenizer_json(content: bytes) -> Callable[[str], int]:
    from tokenizers import Tokenizer

    tokenizer = Tokenizer.from_buffer(content)
    tokenizer.encode_special_tokens = True
    tokenizer.no_truncation()
    tokenizer.no_padding()
    return lambda text: len(tokenizer.encode(text, add_special_tokens=False))


def _load_sentencepiece(content: bytes) -> Callable[[str], int]:
    from sentencepiece import SentencePieceProcessor

    processor = SentencePieceProcessor(model_proto=content)
    return lambda text: len(processor.encode(text))
