"""Export the CSV reports consumed by dashboards."""

from collections.abc import Callable
from functools import partial

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import expr, lit

from subtide.concurrency import map_concurrently, run_concurrently
from subtide.model import evaluation
from subtide.model.classifier import Boosting, fit_and_score
from subtide.operators import (
    accounts,
    cohorts,
    dashboard,
    engagement,
    features,
    reasons,
    revenue,
    segments,
    support,
)
from subtide.operators.reshape import union_all
from subtide.plans.risk import MODEL
from subtide.schemas import Tables
from subtide.session import hash_joins
from subtide.sources.csv_reports import read_report, write_report
from subtide.sources.files import Folder
from subtide.sources.outputs import Output, AtomicUpdate
from subtide.sources.parquet import read_tables
from subtide.sources.scratch import resolve_output_folder

REPORTS_DIR = "reports"

# Report builders, keyed by the file names that dashboards expect.
BUSINESS_REPORTS = {
    "kpis": dashboard.kpi_table,
    "churn_by_plan": segments.plan_summary,
    "churn_by_industry": segments.industry_summary,
    "churn_by_referral": segments.referral_summary,
    "monthly_mrr": revenue.mrr_report,
    "churn_reasons": reasons.churn_reason_report,
    "feature_adoption": features.feature_report,
    "support_by_priority": support.support_report,
    "cohort_retention": cohorts.cohort_report,
    "account_360": accounts.account_features,
}
EVENT_REPORTS = {
    "event_funnel": engagement.funnel_report,
    "early_activation": engagement.activation_report,
}

# Row limit for the risk_scores outreach list. risk_scores_all includes every account.
SHORTLIST_SIZE = 1_000


def export_reports(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    events: bool = True,
    boosting: Boosting = Boosting(),
) -> DataFrame:
    """Write all reports and churn scores, then read back each one's header and row count."""
    output = resolve_output_folder(spark, output, "reports")
    folder = write_reports(read_tables(spark, data_dir), output, events, boosting)
    return summarize_reports(spark, folder)


def write_reports(
    tables: Tables, output: str, events: bool = True, boosting: Boosting = Boosting()
) -> str:
    """Atomically replace all existing reports and return their folder, ``output/reports``.

    The two event reports require ``events``, and the three model reports require accounts from
    both label classes. Skipped reports are omitted; stale versions are never retained.
    """
    with Output(tables["accounts"].sparkSession, output).update() as update:
        stage_reports(tables, update, events, boosting)
    return f"{output}/{REPORTS_DIR}"


def stage_reports(
    tables: Tables, update: AtomicUpdate, events: bool, boosting: Boosting
) -> None:
    """Stage a new set of reports and their scoring model in ``update``."""
    spark = tables["accounts"].sparkSession

    def stage_report(
        inputs: Tables, name: str, build_report: Callable[[Tables], DataFrame]
    ) -> None:
        write_report(build_report(inputs), f"{update.folder(REPORTS_DIR)}/{name}")

    def write_event_reports() -> None:
        inputs = engagement.with_event_aggregates(tables)
        run_concurrently(
            spark,
            *(partial(stage_report, inputs, *entry) for entry in EVENT_REPORTS.items()),
        )

    def write_account_reports() -> None:
        inputs = accounts.with_shared_aggregates(tables)
        run_concurrently(
            spark,
            partial(_stage_model_reports, inputs, update, boosting),
            *(
                partial(stage_report, inputs, *entry)
                for entry in BUSINESS_REPORTS.items()
            ),
        )

    with hash_joins(spark):
        run_concurrently(
            spark, write_account_reports, *([write_event_reports] if events else [])
        )


def summarize_reports(spark: SparkSession, folder: str) -> DataFrame:
    """Return the header and row count of each report in ``folder``."""

    def summarize_report(name: str) -> DataFrame:
        report_df = read_report(spark, f"{folder}/{name}")
        return report_df.select(
            lit(name).alias("report"),
            lit(",".join(report_df.columns)).alias("header"),
            expr("count(*) AS row_count"),
        )

    return union_all(
        map_concurrently(spark, summarize_report, Folder(spark, folder).names())
    )


def _stage_model_reports(
    tables: Tables, update: AtomicUpdate, boosting: Boosting
) -> None:
    fit_result = fit_and_score(tables, boosting)
    if fit_result is None:
        return
    folder = update.folder(REPORTS_DIR)
    scores_df = evaluation.risk_scores(fit_result.scored)
    summary_df = evaluation.model_summary(
        fit_result.model.importances(), fit_result.scored
    )
    run_concurrently(
        scores_df.sparkSession,
        lambda: write_report(scores_df, f"{folder}/risk_scores_all"),
        lambda: write_report(scores_df.limit(SHORTLIST_SIZE), f"{folder}/risk_scores"),
        lambda: write_report(summary_df, f"{folder}/model_summary"),
        lambda: fit_result.model.save(update.folder(MODEL)),
    )
