"""Jobs that run each operator on a folder of corpus tables and return flat columns for reporting."""

import os
from collections.abc import Sequence

from pyspark.sql import DataFrame, SparkSession

from subtide.llm import toxicity
from subtide.llm.corpus import read_table
from subtide.llm.cross_entropy import score_documents
from subtide.llm.decontamination import find_contamination
from subtide.llm.html_text import extract_main_text
from subtide.llm.id_sets import flag_listed_ids
from subtide.llm.licenses import find_licenses
from subtide.llm.mixing import plan_mix
from subtide.llm.near_duplicates import find_near_duplicates
from subtide.llm.neighbour_recall import search_to_recall
from subtide.llm.neighbours import build_graph
from subtide.llm.secret_rules import BASE_RULES
from subtide.llm.secret_scan import find_secrets
from subtide.llm.token_counts import WHITESPACE_TOKENIZER, TokenLedger, count_tokens
from subtide.sources.scratch import resolve_output_folder

# Weights are assigned round-robin to the sources, sorted by name.
SOURCE_WEIGHTS = (5, 2, 1)
# Hold out the labels of one third of the documents to evaluate the toxicity classifier.
HELD_OUT = "crc32(CAST(doc_id AS STRING)) % 3 = 1"


def quality_weights_from_labels(labels: DataFrame) -> DataFrame:
    """Map quality labels to sampling weights: 2 for high quality and 0.25 for low quality."""
    weight_expr = "CASE quality WHEN 1 THEN 2D WHEN 0 THEN 0.25D END"
    return labels.selectExpr("doc_id", f"{weight_expr} AS quality")


def standard_tokenizers(folder: str | None = None) -> list[str]:
    """Return the whitespace tokenizer and the byte-level BPE path in ``folder`` or TOKENIZER_DIR."""
    return [
        WHITESPACE_TOKENIZER,
        f"{folder or os.environ['TOKENIZER_DIR']}/byte_bpe_50k.tiktoken",
    ]


def source_mix(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the number of words to sample from each document for a mix the size of the corpus."""
    quality_weights = quality_weights_from_labels(read_table(spark, data_dir, "labels"))
    plan = plan_mix(
        read_table(spark, data_dir, "documents"), SOURCE_WEIGHTS, quality_weights
    )
    return plan.select(
        "doc_id", "size", "source_size", "target", "taken", "source", "copies"
    )


def benchmark_overlap(spark: SparkSession, data_dir: str) -> DataFrame:
    """Count each document's words that overlap the benchmark, and the benchmark items matched."""
    docs, benchmark = (
        read_table(spark, data_dir, name) for name in ("documents", "benchmark")
    )
    return find_contamination(docs, benchmark).selectExpr(
        "doc_id",
        "n_words",
        "n_hit",
        "CAST(size(items) AS BIGINT) AS n_items",
        "sha2(array_join(sort_array(CAST(items AS ARRAY<STRING>)), ','), 256) AS items_sha256",
        "n_hit > 0 AS contaminated",
    )


def token_totals(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    batch_id: int = 0,
    tokenizers: Sequence[str] | None = None,
) -> DataFrame:
    """Commit document token counts as a batch to the ledger at ``output`` and return its totals."""
    ledger = TokenLedger(spark, resolve_output_folder(spark, output, "token_totals"))
    docs = read_table(spark, data_dir, "documents")
    ledger.commit(batch_id, count_tokens(docs, tokenizers or standard_tokenizers()))
    return ledger.totals()


def nearest_embeddings(
    spark: SparkSession, data_dir: str, k: int = 20, query_every: int = 20
) -> DataFrame:
    """Find the nearest neighbours of each embedding whose id is a multiple of ``query_every``."""
    embeddings = read_table(spark, data_dir, "embeddings")
    queries = embeddings.filter(f"vec_id % {query_every:d} = 0")
    return search_to_recall(build_graph(embeddings), queries, k).neighbours


def page_texts(spark: SparkSession, data_dir: str) -> DataFrame:
    """Extract the main text of each web page."""
    return extract_main_text(read_table(spark, data_dir, "pages")).selectExpr(
        "page_id", "url", "text", "CAST(length(text) AS BIGINT) AS n_chars"
    )


def toxicity_scores(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score each document's toxicity and apply the default and per-language thresholds."""
    docs, labels = (
        read_table(spark, data_dir, name) for name in ("documents", "labels")
    )
    model, thresholds = toxicity.fit_and_calibrate(
        docs, labels.filter(f"NOT {HELD_OUT}")
    )
    return toxicity.with_threshold(
        toxicity.score_toxicity(docs, model), thresholds
    ).selectExpr(
        "doc_id",
        f"{HELD_OUT} AS held_out",
        "score",
        f"IF(score >= {toxicity.DEFAULT_THRESHOLD}D, 1, 0) AS predicted",
        "threshold AS lang_threshold",
        "score >= threshold AS rejected",
    )


def near_duplicate_groups(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's near-duplicate cluster and whether deduplication keeps the document."""
    clusters = find_near_duplicates(read_table(spark, data_dir, "documents"))
    return clusters.select("doc_id", "n_shingles", "component_id", "kept")


def document_secrets(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return the locations of credentials in each document, without the secret values."""

    def filter_by_kind(*kinds: str) -> str:
        return f"filter(secrets, s -> s.kind IN ({', '.join(map(repr, kinds))}))"

    def format_spans(secrets: str) -> str:
        return f"array_join(transform({secrets}, s -> concat_ws(':', s.kind, s.start, s.end)), ',')"

    base_kinds = [rule.kind for rule in BASE_RULES]
    return find_secrets(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        *(
            f"CAST(size({filter_by_kind(kind)}) AS BIGINT) AS n_{kind}"
            for kind in base_kinds
        ),
        f"sha2({format_spans(filter_by_kind(*base_kinds))}, 256) AS base_sha256",
        f"{format_spans('secrets')} AS spans",
    )


def document_licenses(spark: SparkSession, data_dir: str) -> DataFrame:
    """Return each document's best-matching licence, if any, and all licences detected in it."""
    best_match = (
        "array_min(transform(licenses, m -> struct(-m.dice, m.license, m.dice)))"
    )
    return find_licenses(read_table(spark, data_dir, "documents")).selectExpr(
        "doc_id",
        f"{best_match}.license AS license",
        f"{best_match}.dice AS dice",
        "CAST(size(licenses) AS BIGINT) AS n_matches",
        "array_join(sort_array(array_distinct(licenses.license)), ',') AS all_licenses",
    )


def quality_cross_entropy(spark: SparkSession, data_dir: str) -> DataFrame:
    """Score documents by cross-entropy against those labelled high quality; lower is more similar."""
    high_quality = read_table(spark, data_dir, "labels").filter("quality = 1")
    docs = read_table(spark, data_dir, "documents").select("doc_id", "text")
    return score_documents(flag_listed_ids(docs, high_quality, "is_target"))
