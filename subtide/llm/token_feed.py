"""Update a token ledger from a document change feed.

Each change record is a row (doc_id, version, deleted, source, lang, text) holding either the
document's state as of that version or a tombstone.
"""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.streaming import DataStreamWriter

from subtide.functions.columns import alias_exprs
from subtide.llm.token_counts import TokenLedger, count_tokens
from subtide.sources.scratch import Workspace


def commit_changes(
    ledger: TokenLedger, batch_id: int, changes: DataFrame, tokenizers: Sequence[str]
) -> bool:
    """Commit the latest change per document. Return False if the batch was already committed.

    The latest change has the highest version, with nulls lowest. Ties prefer deletes, then the
    greater source, language and token count, so duplicate rows count once. Versions are not
    compared across batches: the later batch takes precedence. A null ``deleted`` is treated as
    false, and changes with a null id are dropped. ``count_tokens`` tokenizes the texts before any
    shuffle. An empty batch leaves the totals unchanged, and extra columns are ignored.
    """
    if ledger.has(batch_id):
        return False
    counts = count_tokens(
        changes.filter("doc_id IS NOT NULL"), tokenizers, ("version", "deleted")
    )
    latest_expr = (
        "max(struct(version, deleted <=> true AS deleted, source, lang, tokens))"
    )
    latest = counts.groupBy("doc_id", "tokenizer").agg(*alias_exprs(last=latest_expr))
    with Workspace(changes.sparkSession, "token-changes") as workspace:
        latest = workspace.store(
            latest.select("doc_id", "tokenizer", "last.*"), "latest"
        )
        return ledger.commit(
            batch_id, latest.filter("NOT deleted"), latest.filter("deleted")
        )


def build_ledger_writer(
    changes: DataFrame, path: str, tokenizers: Sequence[str]
) -> DataStreamWriter:
    """Build a stream writer that commits each micro-batch of ``changes`` to the ledger at ``path``.

    The caller sets the trigger and starts the query. The stream assigns the ledger's batch ids, so
    it must be the only writer. The checkpoint is stored in the ledger directory, and a batch
    replayed after a restart is committed exactly once.
    """

    def commit_batch(batch: DataFrame, batch_id: int) -> None:
        commit_changes(
            TokenLedger(batch.sparkSession, path), batch_id, batch, tokenizers
        )

    return changes.writeStream.option(
        "checkpointLocation", f"{path}/_stream"
    ).foreachBatch(commit_batch)
