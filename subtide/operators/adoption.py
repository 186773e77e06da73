"""Product adoption analyses: the ordered activation funnel and feature co-adoption."""

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql.functions import array_position, col, lit, posexplode

from subtide.functions.columns import alias_exprs, with_columns, fill_nulls_with_zero
from subtide.functions.numeric import flag_pct, percent
from subtide.operators.accounts import account_feature_usage
from subtide.operators.lookups import materialize_lookup
from subtide.operators.ordering import exact_medians
from subtide.operators.reshape import union_all
from subtide.operators.skew import salted_join
from subtide.schemas import Tables
from subtide.sources.scratch import materialize

ONBOARDING = (
    "signup",
    "login",
    "workspace_created",
    "member_added",
    "connector_linked",
)

_MICROS_PER_HOUR = 3_600_000_000


def activation_path(
    tables: Tables, funnel_steps: Sequence[str] = ONBOARDING
) -> DataFrame:
    """Compute account count, conversion rate, median time to convert and churn per funnel step.

    An account reaches a step at its earliest event of that type at or after the time it reached
    the previous step. The event log is scanned once, then each step reads only its own partition.
    """
    events = materialize(
        tables["product_events"]
        .filter(col("event_type").isin(*funnel_steps) & col("event_ts").isNotNull())
        .withColumn("kind", array_position(lit(list(funnel_steps)), col("event_type")))
        .drop("event_type"),
        "path-events",
        partition_by=["kind"],
    )
    step_dfs = []
    for step, event_type in enumerate(funnel_steps, 1):
        step_events = events.filter(f"kind = {funnel_steps.index(event_type) + 1}")
        step_accounts = (
            _reach_next_step(step_events, step_dfs[-1])
            if step_dfs
            else _reach_first_step(step_events, tables["accounts"])
        )
        step_dfs.append(
            materialize(with_columns(step_accounts, step=f"{step:d}"), "path-step")
        )

    reached_steps = union_all(step_dfs)
    duration_exprs = {
        f"step_{n}": f"IF(step = {n}, hours, NULL)"
        for n in range(1, len(funnel_steps) + 1)
    }
    medians = exact_medians(
        reached_steps.select(*alias_exprs(**duration_exprs)), list(duration_exprs)
    ).selectExpr(
        "CAST(substring_index(feature, '_', -1) AS INT) AS step",
        "median AS median_hours",
    )
    step_metrics = reached_steps.groupBy("step").agg(
        *alias_exprs(accounts="count(*)", churn_pct=flag_pct("churn_flag"))
    )
    all_steps = events.sparkSession.range(1).select(posexplode(lit(list(funnel_steps))))
    funnel = all_steps.selectExpr("pos + 1 AS step", "col AS event_type").join(
        step_metrics, "step", "left"
    )
    conversion_pct = percent("accounts", "lag(accounts) OVER (ORDER BY step)")
    return fill_nulls_with_zero(
        funnel.join(medians, "step", "left"), "accounts"
    ).selectExpr(
        *("step", "event_type", "accounts", f"{conversion_pct} AS pct_of_previous"),
        *("median_hours", "churn_pct"),
    )


def feature_co_adoption(tables: Tables) -> DataFrame:
    """Compute account counts, lift and churn for each pair of features used by the same account.

    Lift is the ratio of observed co-occurrence to that expected by chance. Usage is first reduced
    to one row per account and feature, so no account generates more pairs than the result has
    rows. The pairs are partially aggregated before the shuffle.
    """
    used_features = materialize(
        account_feature_usage(tables)
        .filter("feature_name IS NOT NULL")
        .join(tables["accounts"], "account_id")
        .select("account_id", "feature_name", "churn_flag"),
        "features-used",
    )
    accounts_per_feature = materialize_lookup(
        used_features.groupBy("feature_name").count(), "feature-reach"
    )
    pairs = (
        used_features.withColumnRenamed("feature_name", "feature_a")
        .join(
            used_features.selectExpr("account_id", "feature_name AS feature_b"),
            "account_id",
        )
        .filter("feature_a < feature_b")
        .groupBy("feature_a", "feature_b")
        .agg(*alias_exprs(accounts_both="count(*)", churn_pct=flag_pct("churn_flag")))
        .withColumn(
            "users", used_features.selectExpr("count(DISTINCT account_id)").scalar()
        )
    )
    for suffix in "ab":
        pairs = pairs.join(
            accounts_per_feature.toDF(f"feature_{suffix}", f"accounts_{suffix}"),
            f"feature_{suffix}",
        )
    return pairs.selectExpr(
        *("feature_a", "feature_b", "accounts_both", "accounts_a", "accounts_b"),
        "double(accounts_both) * users / (double(accounts_a) * accounts_b) AS lift",
        "churn_pct",
    )


def _reach_first_step(events: DataFrame, accounts: DataFrame) -> DataFrame:
    first_events = events.groupBy("account_id").agg(
        *alias_exprs(reached_at="min(event_ts)", hours="CAST(NULL AS DOUBLE)")
    )
    return first_events.join(accounts.select("account_id", "churn_flag"), "account_id")


def _reach_next_step(events: DataFrame, previous_step: DataFrame) -> DataFrame:
    elapsed_hours = f"timestampdiff(MICROSECOND, min(reached_at), min(event_ts)) / {_MICROS_PER_HOUR}"
    return (
        salted_join(
            events, previous_step, ["account_id"], "inner", spread_by="event_id"
        )
        .filter("event_ts >= reached_at")
        .groupBy("account_id", "churn_flag")
        .agg(*alias_exprs(hours=elapsed_hours, reached_at="min(event_ts)"))
    )
