"""Five-stage pipeline that builds a training mix from raw documents.

Each stage reads the full output of the previous stage and checkpoints its result to shared storage,
so losing an executor requires recomputing at most part of one stage.
"""

from pyspark.sql import DataFrame, SparkSession

from subtide.llm.corpus import read_table
from subtide.llm.decontamination import drop_contaminated
from subtide.llm.mixing import apply_mix, plan_mix
from subtide.llm.near_duplicates import drop_near_duplicates
from subtide.llm.queries import HELD_OUT, SOURCE_WEIGHTS, quality_weights_from_labels
from subtide.llm.secret_scan import redact_secrets
from subtide.llm.toxicity import drop_toxic, fit_and_calibrate
from subtide.sources.scratch import Workspace, materialize, release_shuffles


def remove_toxic(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that score at or above their language's toxicity threshold."""
    labels = read_table(spark, sf_dir, "labels").filter(f"NOT {HELD_OUT}")
    return drop_toxic(docs, *fit_and_calibrate(docs, labels))


def remove_near_duplicates(
    spark: SparkSession, docs: DataFrame, sf_dir: str
) -> DataFrame:
    """Keep the first document in each near-duplicate cluster."""
    return drop_near_duplicates(docs)


def decontaminate(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Drop documents that contain benchmark passages."""
    return drop_contaminated(docs, read_table(spark, sf_dir, "benchmark"))


def hide_secrets(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Redact credentials without dropping any documents."""
    return redact_secrets(docs)


def mix_sources(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Resample documents according to the mix plan, numbering each copy in ``epoch``."""
    quality_weights = quality_weights_from_labels(read_table(spark, sf_dir, "labels"))
    return apply_mix(docs, plan_mix(docs, SOURCE_WEIGHTS, quality_weights))


STAGES = [
    ("toxicity", remove_toxic),
    ("near_duplicates", remove_near_duplicates),
    ("decontamination", decontaminate),
    ("secrets", hide_secrets),
    ("mixing", mix_sources),
]


def run_pipeline(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Run all ``STAGES`` using the documents, labels and benchmark tables in ``sf_dir``.

    Null, empty and very long texts are filtered like any other; the mix excludes texts with no
    words. Duplicate rows are deduplicated, with ties broken by lowest id. Null is treated as a
    separate language and source, and rows with a null id are never considered duplicates. Empty
    input yields empty output. Extra columns pass through unchanged, except one named ``epoch``.
    """
    docs = read_table(spark, sf_dir, "documents")
    *upstream_stages, (_, last_stage) = STAGES
    with Workspace(spark, "corpus-stages") as workspace:
        for _, stage in upstream_stages:
            docs = workspace.store(stage(spark, docs, sf_dir), "documents")
            release_shuffles(spark)
        return materialize(last_stage(spark, docs, sf_dir), "training-mix")
