"""Document scoring by cross-entropy difference (Moore and Lewis, 2010).

Two bigram models share a vocabulary and smoothing method: a target model fit on the target
documents and a background model fit on the whole corpus. A document's score is its mean per-token
target loss minus its background loss. Lower scores mean greater similarity to the target.

All bigrams in all documents are counted. A bounded set of the most frequent is broadcast and scored
map-side to avoid hot keys. The remaining bigrams grow with the corpus, so their counts are
hash-partitioned into blocks and each document's rare bigrams are shuffled to the matching block.

The vocabulary also grows with the corpus. Once it exceeds the broadcast limit, only the most
frequent words are broadcast, and the ids and counts of the rest are joined to the texts using them.
"""

import math
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import DataFrame, GroupedData

from subtide.functions.columns import alias_exprs, with_columns
from subtide.llm.corpus import SAFE_TEXT
from subtide.llm.packing import to_list_array, pack, unpack
from subtide.llm.words import hash_terms, run_starts, mix64, split_batches
from subtide.sources.scratch import Workspace, materialize, release_shuffles

MIN_TARGET_COUNT = 2
MAX_BROADCAST_WORDS = 1_000_000
MAX_BROADCAST_BIGRAMS = 1_000_000
BIGRAM_WEIGHT = 0.3
TOKENS_PER_BLOCK = 2_000_000

_BATCH_BYTES = 4 << 20
# Parquet is read in batches of thousands of rows, so keep each stored row small.
_BIGRAMS_PER_STORED_ROW = 128
# Special token ids. The boundary token's id is also used as its hash.
_BOUNDARY, _UNKNOWN = 0, 1
_COUNT_COLUMNS = ("target", "background")
_SUM_COLUMNS = ("n_tokens", "target_bits", "background_bits")
_BIGRAMS_SCHEMA = (
    "previous array<int>, word array<int>, target array<{0}>, background array<{0}>"
)
_LOSSES_SCHEMA = (
    "doc_id array<bigint>, n_tokens array<int>, target_bits array<float>,"
    " background_bits array<float>"
)
_RARE_WORD_COLUMNS = ("rare_number", "rare_target", "rare_background")
_RARE_WORDS_SCHEMA = ", ".join(f"{name} array<bigint>" for name in _RARE_WORD_COLUMNS)
_SCORES_SCHEMA = (
    "doc_id bigint, n_tokens bigint, target_bits double, background_bits double"
)


def score_documents(
    docs: DataFrame,
    is_target_col: str = "is_target",
    max_broadcast_words: int = MAX_BROADCAST_WORDS,
    bigram_weight: float = BIGRAM_WEIGHT,
    max_broadcast_bigrams: int = MAX_BROADCAST_BIGRAMS,
    tokens_per_block: int = TOKENS_PER_BLOCK,
) -> DataFrame:
    """Score ``docs``, which must have an integer doc_id, text and a boolean ``is_target_col``.

    Returns one row per doc_id with n_tokens, target_bits and background_bits (mean per-token
    losses) and score (their difference). Tokens are lowercased alphanumeric sequences plus an
    end-of-text token.

    The vocabulary has no size cap and contains every word that occurs at least twice in the target;
    other words map to a single unknown token. A token's probability interpolates its conditional
    bigram probability, weighted by ``bigram_weight``, with its add-one smoothed unigram
    probability. A document's own occurrences of a bigram are excluded from the bigram estimate
    (leave-one-out) to avoid leakage. The two broadcast limits and ``tokens_per_block`` bound task
    memory and do not affect the scores.

    Null texts and texts with no words have 0 tokens and null metrics; long texts are not truncated.
    A null target flag is treated as false. Duplicate rows are all counted, and rows that share an
    id are averaged together. Rows with a null id contribute to the models but are not scored. Empty
    input yields empty output, and extra columns are ignored.
    """
    texts = docs.select(
        *alias_exprs(doc_id="CAST(doc_id AS BIGINT)", text=SAFE_TEXT),
        docs[is_target_col].eqNullSafe(True).alias("is_target"),
    )
    spark = docs.sparkSession
    with Workspace(spark, "language-models") as workspace:
        models, texts = _fit_unigrams(
            texts, max_broadcast_words, bigram_weight, tokens_per_block, workspace
        )
        partial_counts = texts.mapInArrow(
            models.count_bigrams, f"block bigint, {_BIGRAMS_SCHEMA.format('int')}"
        )
        merged_counts = models.by_block(partial_counts).applyInArrow(
            _merge_counts, f"block bigint, {_BIGRAMS_SCHEMA.format('bigint')}"
        )
        bigrams = workspace.store(merged_counts, "bigrams")
        models = models.knowing_frequent(bigrams, max_broadcast_bigrams)
        release_shuffles(spark)
        schema = f"block bigint, {_BIGRAMS_SCHEMA.format('int')}, holder array<bigint>, {_LOSSES_SCHEMA}"
        partial_scores = texts.filter("doc_id IS NOT NULL").mapInArrow(
            models.score_frequent, f"{schema}, {_RARE_WORDS_SCHEMA}"
        )
        losses = (
            models.by_block(partial_scores)
            .cogroup(models.by_block(bigrams))
            .applyInArrow(
                lambda partials, block: models.score_rare(partials, block),
                f"block bigint, {_LOSSES_SCHEMA}",
            )
        )
        scores = models.by_block(losses).applyInArrow(_mean_losses, _SCORES_SCHEMA)
        return materialize(
            with_columns(scores, score="target_bits - background_bits"), "lm-scores"
        )


@dataclass(frozen=True)
class _Models:
    """Bounded state of both models, shared by all tasks, with the counting and scoring steps.

    A bigram key packs two token ids into one integer. Count arrays have two rows: target and
    background. Rare words (vocabulary words that are not broadcast) get ids after the broadcast
    words; a rare-word array has ids in its first row, followed by the two count rows.
    """

    vocabulary: Broadcast
    unigrams: Broadcast
    totals: np.ndarray
    distinct_tokens: int
    blocks: int
    bigram_weight: float
    frequent: Broadcast | None = None

    def by_block(self, df: DataFrame) -> GroupedData:
        """Group rows by block, with one partition per block."""
        keyed = df.withColumn("block", df["block"].cast("int"))
        return keyed.repartitionById(self.blocks, "block").groupBy("block")

    def knowing_frequent(self, bigrams: DataFrame, limit: int) -> "_Models":
        """Return a copy with up to ``limit`` of the most frequent bigrams broadcast."""
        exploded = bigrams.selectExpr(
            "inline(arrays_zip(previous, word, target, background))"
        )
        top_bigrams = exploded.filter(
            _most_frequent_predicate(exploded, "background", limit)
        ).toArrow()
        prev_ids, word_ids, *counts = (
            column.to_numpy() for column in top_bigrams.columns
        )
        lookup = _sum_by_key(_bigram_key(prev_ids, word_ids), np.array(counts))
        return replace(
            self, frequent=bigrams.sparkSession.sparkContext.broadcast(lookup)
        )

    def count_bigrams(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        for batch in split_batches(batches, _BATCH_BYTES):
            keys, row_idx = self._bigrams(batch)
            keys, counts = _count_by_key(keys, _target_mask(batch)[row_idx])
            yield pack(
                self._block_of(keys), **_bigram_columns(keys, counts.astype(np.int32))
            )

    def score_frequent(
        self, batches: Iterator[pa.RecordBatch]
    ) -> Iterator[pa.RecordBatch]:
        """Yield each document's frequent-bigram losses, plus its rare bigrams and their counts."""
        frequent_keys, counts = self.frequent.value
        for batch in split_batches(batches, _BATCH_BYTES):
            keys, row_idx = self._bigrams(batch)
            order = np.argsort(keys, kind="stable")
            starts = run_starts(keys[order], row_idx[order])
            freqs = np.diff(starts, append=len(keys)).astype(np.int32)
            keys, row_idx = keys[order[starts]], row_idx[order[starts]]
            doc_counts = np.array([freqs * _target_mask(batch)[row_idx], freqs])
            idx = _position(frequent_keys, keys)
            doc_ids, is_rare = batch["doc_id"].to_numpy(), idx < 0
            rare_words = _deduplicate_by_first_row(_unpack_rare_words(batch)[1:])
            losses = self._losses(
                keys[~is_rare],
                counts[:, idx[~is_rare]],
                doc_counts[:, ~is_rare],
                rare_words,
            )
            sums = [
                np.bincount(row_idx[~is_rare], values, batch.num_rows)
                for values in losses
            ]
            rare_cols = _bigram_columns(keys[is_rare], doc_counts[:, is_rare])
            unscored = pack(
                self._block_of(keys[is_rare]),
                **rare_cols,
                holder=doc_ids[row_idx[is_rare]],
            )
            scored = self._pack_losses(*_sum_by_key(doc_ids, np.array(sums)))
            tables = [
                pa.table(unscored),
                scored,
                self._pack_rare_words(keys[is_rare], rare_words),
            ]
            yield from pa.concat_tables(tables, promote_options="default").to_batches()

    def score_rare(self, partials: pa.Table, block: pa.Table) -> pa.Table:
        """Score one block's rare bigrams and add the losses already computed in ``partials``."""
        (keys, doc_counts), (block_keys, totals) = _unpack_bigrams(
            partials
        ), _sum_by_key(*_unpack_bigrams(block))
        counts = doc_counts.astype(np.int64)
        idx = _position(block_keys, keys)
        counts[:, idx >= 0] = totals[:, idx[idx >= 0]]
        rare_words = _deduplicate_by_first_row(
            np.array(unpack(partials, *_RARE_WORD_COLUMNS))
        )
        losses = np.hstack(
            [
                self._losses(keys, counts, doc_counts, rare_words),
                unpack(partials, *_SUM_COLUMNS),
            ]
        )
        doc_ids = np.concatenate(unpack(partials, "holder", "doc_id"))
        return self._pack_losses(*_sum_by_key(doc_ids, losses))

    def _losses(
        self,
        keys: np.ndarray,
        counts: np.ndarray,
        doc_counts: np.ndarray,
        rare_words: np.ndarray,
    ) -> list[np.ndarray]:
        """Return the token count and both models' losses, in bits, per (document, bigram) pair."""
        losses = [doc_counts[1]]
        for model_idx, (total, corpus_count, doc_count) in enumerate(
            zip(self.totals, counts, doc_counts)
        ):
            get_counts = partial(self._unigram_counts, model_idx, rare_words)
            bigram_prob = (corpus_count - doc_count) / np.maximum(
                get_counts(keys >> 32) - doc_count, 1
            )
            unigram_prob = (get_counts(keys & 0xFFFFFFFF) + 1) / (
                total + self.distinct_tokens
            )
            prob = (
                self.bigram_weight * bigram_prob
                + (1 - self.bigram_weight) * unigram_prob
            )
            losses.append(doc_counts[1] * -np.log2(prob))
        return losses

    def _unigram_counts(
        self, model_idx: int, rare_words: np.ndarray, tokens: np.ndarray
    ) -> np.ndarray:
        frequent_counts = self.unigrams.value[model_idx]
        counts = frequent_counts.take(tokens, mode="clip")
        is_rare = tokens >= len(frequent_counts)
        counts[is_rare] = rare_words[
            1 + model_idx, rare_words[0].searchsorted(tokens[is_rare])
        ]
        return counts

    def _pack_rare_words(self, keys: np.ndarray, rare_words: np.ndarray) -> pa.Table:
        """Pack the ids and counts of each bigram's rare words, keyed by that bigram's block."""
        tokens = np.array([keys >> 32, keys & 0xFFFFFFFF])
        token_pos, bigram_idx = np.nonzero(tokens >= self.unigrams.value.shape[1])
        matched_words = rare_words[
            :, rare_words[0].searchsorted(tokens[token_pos, bigram_idx])
        ]
        return pa.table(
            pack(
                self._block_of(keys[bigram_idx]),
                **dict(zip(_RARE_WORD_COLUMNS, matched_words)),
            )
        )

    def _pack_losses(self, doc_ids: np.ndarray, sums: Sequence[np.ndarray]) -> pa.Table:
        typed_sums = map(np.ndarray.astype, sums, (np.int32, np.float32, np.float32))
        return pa.table(
            pack(
                self._block_of(doc_ids),
                doc_id=doc_ids,
                **dict(zip(_SUM_COLUMNS, typed_sums)),
            )
        )

    def _bigrams(self, batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
        """Return the key and row index of every bigram in the batch."""
        hashes, row_idx = _tokens(batch)
        encoded = pa.array(hashes).dictionary_encode()
        unique_hashes = encoded.dictionary.to_numpy()
        word_ids = _position(self.vocabulary.value, unique_hashes) + _UNKNOWN + 1
        rare_hashes, rare_ids = _deduplicate_by_first_row(_unpack_rare_words(batch)[:2])
        idx = _position(rare_hashes, unique_hashes.view(np.int64))
        word_ids[idx >= 0] = rare_ids[idx[idx >= 0]]
        tokens = np.where(unique_hashes == _BOUNDARY, _BOUNDARY, word_ids)[
            encoded.indices.to_numpy()
        ]
        # Each text ends with a boundary token, which doubles as the next text's start token.
        return _bigram_key(np.roll(tokens, 1), tokens), row_idx

    def _block_of(self, keys: np.ndarray) -> np.ndarray:
        return mix64(keys.view(np.uint64)) % np.uint64(self.blocks)


def _fit_unigrams(
    texts: DataFrame,
    max_broadcast_words: int,
    bigram_weight: float,
    tokens_per_block: int,
    workspace: Workspace,
) -> tuple[_Models, DataFrame]:
    """Return the unigram-only models and the texts joined with any non-broadcast vocabulary."""
    sum_exprs = alias_exprs(target="sum(target)", background="sum(background)")
    partial_counts = texts.mapInArrow(
        _count_words, "word bigint, target bigint, background bigint"
    )
    words = workspace.store(partial_counts.groupBy("word").agg(*sum_exprs), "words")
    in_vocab = f"target >= {MIN_TARGET_COUNT} AND word != {_BOUNDARY}"
    is_unknown = f"target < {MIN_TARGET_COUNT} AND word != {_BOUNDARY}"
    vocab_size, *sums = words.selectExpr(
        f"count_if({in_vocab})",
        *(
            f"sum({column}) FILTER (WHERE {predicate})"
            for predicate in ("true", is_unknown)
            for column in _COUNT_COLUMNS
        ),
    ).first()
    totals, unknown_counts = np.reshape([value or 0 for value in sums], (2, 2))
    can_broadcast = vocab_size <= max_broadcast_words
    is_frequent = (
        in_vocab
        if can_broadcast
        else _most_frequent_predicate(words, "background", max_broadcast_words)
    )
    is_frequent = f"({is_frequent} OR word = {_BOUNDARY})"
    frequent_words = words.filter(is_frequent).toArrow()
    hashes, *counts = (
        np.append(column.to_numpy(), 0) for column in frequent_words.columns
    )
    hashes, counts = _sum_by_key(hashes.view(np.uint64), np.array(counts))
    vocab_mask = (counts[0] >= MIN_TARGET_COUNT) | (hashes == _BOUNDARY)
    unigrams = np.insert(
        counts.compress(vocab_mask, axis=1), _UNKNOWN, unknown_counts, axis=1
    )
    sc = texts.sparkSession.sparkContext
    num_blocks = max(math.ceil(totals[1] / tokens_per_block), 4 * sc.defaultParallelism)
    if not can_broadcast:
        rare_words = _assign_word_ids(
            words.filter(f"{in_vocab} AND NOT {is_frequent}"),
            unigrams.shape[1],
            num_blocks,
        )
        texts = _with_rare_words(texts, rare_words, sc.broadcast(hashes), workspace)
        release_shuffles(texts.sparkSession)
    broadcasts = sc.broadcast(hashes[vocab_mask][1:]), sc.broadcast(unigrams)
    return (
        _Models(
            *broadcasts, totals, vocab_size + _UNKNOWN + 1, num_blocks, bigram_weight
        ),
        texts,
    )


def _assign_word_ids(words: DataFrame, start_id: int, num_blocks: int) -> DataFrame:
    """Add a unique word id as ``number``, interleaved across blocks to avoid coordination."""
    block = f"pmod(word, {num_blocks})"
    rank = f"row_number() OVER (PARTITION BY {block} ORDER BY word) - 1L"
    overflow_error = "raise_error('The vocabulary does not fit 32-bit token numbers.')"
    indexed = with_columns(
        words, number=f"{start_id} + ({rank}) * {num_blocks} + {block}"
    )
    return with_columns(
        indexed, number=f"coalesce(try_cast(number AS INT), {overflow_error})"
    )


def _with_rare_words(
    texts: DataFrame, rare_words: DataFrame, frequent: Broadcast, workspace: Workspace
) -> DataFrame:
    """Add a ``rare_words`` column with the hash, id and counts of each rare word in the text.

    Words in ``frequent``, including out-of-vocabulary ones, skip the join to avoid hot keys. A
    ``text_key`` collision is harmless: it only attaches extra words that the text does not use.
    """
    keyed = with_columns(texts, text_key="xxhash64(doc_id, text)")
    words_by_text = (
        keyed.mapInArrow(
            partial(_list_infrequent_words, frequent), "text_key bigint, word bigint"
        )
        .join(rare_words.hint("merge"), "word")
        .repartition("text_key")
        .groupBy("text_key")
        .agg(
            *alias_exprs(
                rare_words="collect_set(struct(word, number, target, background))"
            )
        )
    )
    words_by_text = workspace.store(words_by_text, "texts")
    release_shuffles(texts.sparkSession)
    return workspace.store(
        keyed.join(words_by_text.hint("merge"), "text_key", "left").drop("text_key"),
        "texts",
    )


def _list_infrequent_words(
    frequent: Broadcast, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _BATCH_BYTES):
        hashes, row_idx = _tokens(batch)
        encoded = pa.array(hashes).dictionary_encode()
        unique_hashes = encoded.dictionary.to_numpy()
        codes = encoded.indices.to_numpy()
        is_infrequent = (_position(frequent.value, unique_hashes) < 0)[codes]
        pairs = np.unique(_bigram_key(row_idx[is_infrequent], codes[is_infrequent]))
        words = unique_hashes[pairs & 0xFFFFFFFF].view(np.int64)
        yield pa.record_batch(
            {"text_key": batch["text_key"].take(pairs >> 32), "word": words}
        )


def _unpack_rare_words(batch: pa.RecordBatch) -> np.ndarray:
    """Flatten ``rare_words`` into four rows: hashes, ids, target counts and background counts."""
    if "rare_words" not in batch.column_names:
        return np.empty((4, 0), np.int64)
    fields = pc.list_flatten(batch["rare_words"]).flatten()
    return np.array([field.to_numpy() for field in fields], np.int64)


def _deduplicate_by_first_row(matrix: np.ndarray) -> np.ndarray:
    """Deduplicate and sort the columns of a 2D array, using the first row as the key."""
    return matrix.take(np.unique(matrix[0], return_index=True)[1], axis=1)


def _most_frequent_predicate(df: DataFrame, count_col: str, limit: int) -> str:
    """Build a predicate that selects at most ``limit`` rows with the highest counts above 1."""
    # The histogram is small: counts that sum to n have fewer than sqrt(2n) + 1 distinct values.
    histogram = (
        df.groupBy(count_col).count().toArrow().sort_by([(count_col, "descending")])
    )
    freqs, num_rows = (column.to_numpy() for column in histogram.columns)
    return f"{count_col} > {freqs[np.cumsum(num_rows) > limit].max(initial=1)}"


def _count_words(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in split_batches(batches, _BATCH_BYTES):
        hashes, row_idx = _tokens(batch)
        words, counts = _count_by_key(
            hashes.view(np.int64), _target_mask(batch)[row_idx]
        )
        yield pa.record_batch({"word": words, **dict(zip(_COUNT_COLUMNS, counts))})


def _merge_counts(block: pa.Table) -> pa.Table:
    """Sum a block's bigram counts, dropping singletons since their document supplies the count."""
    keys, counts = _sum_by_key(*_unpack_bigrams(block))
    is_repeated = counts[1] > 1
    starts = np.arange(0, is_repeated.sum(), _BIGRAMS_PER_STORED_ROW)
    columns = _bigram_columns(keys[is_repeated], counts[:, is_repeated])
    list_columns = {
        name: to_list_array(values, starts) for name, values in columns.items()
    }
    return pa.table(
        {"block": np.full(len(starts), block["block"][0].as_py()), **list_columns}
    )


def _mean_losses(block: pa.Table) -> pa.Table:
    doc_ids, *partial_sums = unpack(block, "doc_id", *_SUM_COLUMNS)
    doc_ids, (n_tokens, *losses) = _sum_by_key(
        doc_ids, np.array(partial_sums, np.float64)
    )
    means = (
        pa.array(loss / np.maximum(n_tokens, 1), mask=n_tokens == 0) for loss in losses
    )
    return pa.table(
        [doc_ids, n_tokens.astype(np.int64), *means], ["doc_id", *_SUM_COLUMNS]
    )


def _tokens(batch: pa.RecordBatch) -> tuple[np.ndarray, np.ndarray]:
    """Return the hash and row index of every token in the batch."""
    hashes_by_row = hash_terms(batch["text"])
    lengths = np.array([len(row_hashes) for row_hashes in hashes_by_row])
    hashes = np.insert(
        np.concatenate(hashes_by_row), np.cumsum(lengths)[lengths > 0], _BOUNDARY
    )
    return hashes, np.repeat(
        np.arange(len(hashes_by_row), dtype=np.int32), lengths + (lengths > 0)
    )


def _target_mask(batch: pa.RecordBatch) -> np.ndarray:
    return batch["is_target"].to_numpy(zero_copy_only=False)


def _count_by_key(
    keys: np.ndarray, target_mask: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys with their target and background counts."""
    unique_keys, background_counts = np.unique(keys, return_counts=True)
    target_keys, freqs = np.unique(keys[target_mask], return_counts=True)
    target_counts = np.zeros_like(background_counts)
    target_counts[unique_keys.searchsorted(target_keys)] = freqs
    return unique_keys, np.array([target_counts, background_counts])


def _sum_by_key(keys: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Return the sorted unique keys and the per-key sums of each row of ``values``."""
    order = np.argsort(keys)
    starts = run_starts(keys[order])
    return keys[order[starts]], np.array(
        [np.add.reduceat(row[order], starts) for row in values]
    )


def _position(sorted_keys: np.ndarray, keys: np.ndarray) -> np.ndarray:
    """Return the index of each key in ``sorted_keys``, or -1 if not found."""
    if not len(sorted_keys):
        return np.full(len(keys), -1)
    idx = sorted_keys.searchsorted(keys)
    return np.where(sorted_keys.take(idx, mode="clip") == keys, idx, -1)


def _bigram_key(prev_ids: np.ndarray, word_ids: np.ndarray) -> np.ndarray:
    return prev_ids.astype(np.int64) << 32 | word_ids


def _bigram_columns(keys: np.ndarray, counts: np.ndarray) -> dict[str, np.ndarray]:
    token_cols = {
        "previous": (keys >> 32).astype(np.int32),
        "word": keys.astype(np.int32),
    }
    return {**token_cols, **dict(zip(_COUNT_COLUMNS, counts))}


def _unpack_bigrams(table: pa.Table) -> tuple[np.ndarray, np.ndarray]:
    prev_ids, word_ids, *counts = unpack(table, "previous", "word", *_COUNT_COLUMNS)
    return _bigram_key(prev_ids, word_ids), np.array(counts)
