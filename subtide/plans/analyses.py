"""Run all nineteen standard business analyses on a new export in a single job."""

from collections.abc import Callable, Sequence
from datetime import date
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from subtide.concurrency import map_concurrently
from subtide.functions.numeric import cast_money, sum_money
from subtide.operators import (
    churn,
    cohorts,
    engagement,
    features,
    reasons,
    revenue,
    support,
)
from subtide.operators.accounts import with_shared_aggregates
from subtide.operators.reshape import union_all
from subtide.plans import REPORTING_DATE
from subtide.plans.cleaning import clean_export
from subtide.schemas import EXPORT_TABLES, PRODUCT_EVENTS, Tables
from subtide.sources.files import escape_glob
from subtide.sources.outputs import replacement
from subtide.sources.parquet import read_tables
from subtide.sources.scratch import resolve_output_folder
from subtide.sources.warehouse import Warehouse

ANALYSES_DIR = "analyses"


def analyse_cleaned_export(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    csv: bool = False,
    date_formats: Sequence[str] = (),
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Clean the export, run all nineteen analyses and write the results alongside its tables.

    Each result is a Parquet table under ``output/analyses``. Returns their row counts and control
    totals.
    """
    output = resolve_output_folder(spark, output, "analyses")
    clean_export(spark, data_dir, output, csv, date_formats)
    event_tables = read_tables(spark, data_dir, [PRODUCT_EVENTS])
    tables = with_shared_aggregates(
        {**Warehouse(spark, output).read(EXPORT_TABLES), **event_tables}
    )
    analyses = _get_analyses(as_of)
    with replacement(spark, output, ANALYSES_DIR) as staging_dir:

        def write_analysis(name: str) -> None:
            analysis, _ = analyses[name]
            analysis(tables).write.parquet(f"{staging_dir}/{name}")

        map_concurrently(spark, write_analysis, analyses)

    def summarize_result(name: str) -> DataFrame:
        _, control_col = analyses[name]
        return spark.read.parquet(
            escape_glob(f"{output}/{ANALYSES_DIR}/{name}")
        ).selectExpr(
            f"'{name}' AS analysis",
            "count(*) AS row_count",
            f"{sum_money(cast_money(control_col))} AS control_total",
        )

    return union_all(map_concurrently(spark, summarize_result, analyses))


def _get_analyses(as_of: date) -> dict[str, tuple[Callable[[Tables], DataFrame], str]]:
    """Map each analysis name to its function and the control total column for detecting changes."""
    return {
        "headline_kpis": (revenue.headline_kpis, "current_mrr"),
        "top_accounts_by_mrr": (revenue.top_accounts_by_mrr, "current_mrr"),
        "mrr_waterfall": (revenue.mrr_waterfall, "active_mrr"),
        "logo_churn": (churn.logo_churn, "logo_churn_pct"),
        "churn_by_plan_ranked": (churn.churn_by_plan_ranked, "churn_pct"),
        "churn_by_industry_referral": (churn.churn_by_industry_referral, "churn_pct"),
        "churn_by_plan_change": (churn.churn_by_plan_change, "churn_pct"),
        "churn_by_billing": (churn.churn_by_billing, "churn_pct"),
        "churn_by_feature_breadth": (churn.churn_by_feature_breadth, "churn_pct"),
        "churn_by_error_quartile": (churn.churn_by_error_quartile, "churn_pct"),
        "churn_by_csat_band": (churn.churn_by_csat_band, "churn_pct"),
        "at_risk_accounts": (churn.at_risk_accounts, "current_mrr"),
        "top_churn_reasons": (reasons.top_churn_reasons, "events"),
        "cohort_retention": (
            partial(cohorts.cohort_retention, as_of=as_of),
            "retained_pct",
        ),
        "lifetime_by_plan": (
            partial(cohorts.lifetime_by_plan, as_of=as_of),
            "avg_life_months",
        ),
        "feature_ranking": (features.feature_ranking, "accounts_using"),
        "ticket_priority_mix": (support.ticket_priority_mix, "avg_csat"),
        "event_funnel": (engagement.event_funnel, "accounts"),
        "early_activation": (engagement.early_activation, "churn_pct"),
    }
