"""Load the tables into an external relational database over JDBC."""

from collections.abc import Sequence
from contextlib import AbstractContextManager, nullcontext
from datetime import date
from decimal import Decimal

from pyspark.sql import DataFrame, SparkSession

from subtide.concurrency import map_concurrently
from subtide.functions.columns import with_columns
from subtide.operators import quality, views
from subtide.operators.accounts import with_shared_aggregates
from subtide.operators.reshape import union_all
from subtide.operators.skew import salted_join
from subtide.plans import REPORTING_DATE
from subtide.plans.cleaning import clean_export
from subtide.plans.warehouse import CONTROL_COLUMNS, all_six
from subtide.schemas import (
    ACCOUNTS,
    ALL_TABLES,
    EXPORT_TABLES,
    PRODUCT_EVENTS,
    Tables,
    TableSpec,
)
from subtide.sources import jdbc
from subtide.sources.outputs import replacement
from subtide.sources.parquet import read_tables
from subtide.sources.scratch import materialize, resolve_output_folder
from subtide.sources.warehouse import Warehouse

# Prefix of the Spark config keys for the JDBC connection.
JDBC_CONFIG_PREFIX = "spark.subtide.jdbc."

QUARANTINE_DIR = "held_back"

_ACCOUNTS_WITH_CHURN_LOG = (
    "(SELECT churn_flag, logged.account_id IS NOT NULL AS has_churn_event FROM accounts"
    " LEFT JOIN (SELECT DISTINCT account_id FROM churn_events) logged"
    " ON logged.account_id = accounts.account_id) checked"
)


def load_external_database(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: jdbc.Database | None = None,
    events: bool = True,
) -> DataFrame:
    """Bulk-load the tables into a relational database, parents first, replacing existing tables.

    Connects to ``target``, falling back to the spark.subtide.jdbc.url, .user and .password
    settings. If neither is set, a local session does a dry run against a temporary database.
    Rows that violate a foreign key are quarantined in ``output/held_back`` and counted.
    """
    tables = all_six(
        read_tables(spark, data_dir, ALL_TABLES if events else EXPORT_TABLES)
    )
    valid_tables = enforce_foreign_keys(
        tables, resolve_output_folder(spark, output, "database-load")
    )
    with _opened(spark, target) as database:
        jdbc.replace_tables(
            database, {spec: valid_tables[spec.name] for spec in ALL_TABLES}
        )
        row_counts = {
            name: jdbc.query(spark, database, f"SELECT COUNT(*) FROM {name}")[0]
            for name in valid_tables
        }
    return union_all(
        tables[name].selectExpr(
            f"'{name}' AS table_name",
            "count(*) AS rows_in",
            f"{rows_loaded}L AS rows_loaded",
            f"count(*) - {rows_loaded}L AS rows_held_back",
        )
        for name, rows_loaded in row_counts.items()
    )


def run_export_into_database(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    target: jdbc.Database | None = None,
    csv: bool = False,
    date_formats: Sequence[str] = (),
    events: bool = True,
    as_of: date = REPORTING_DATE,
) -> DataFrame:
    """Clean the export, load its tables and views into a database, and run the quality checks.

    The connection is resolved as in ``load_external_database``. See ``publish_external``.
    """
    output = resolve_output_folder(spark, output, "database-run")
    with _opened(spark, target) as database:
        clean_export(spark, data_dir, output, csv, date_formats)
        event_log = read_tables(spark, data_dir, [PRODUCT_EVENTS] if events else [])
        tables = all_six({**Warehouse(spark, output).read(EXPORT_TABLES), **event_log})
        return publish_external(tables, database, output, as_of)


def get_configured_database(spark: SparkSession) -> jdbc.Database | None:
    """Return the database from the session config, or None if no JDBC URL is set."""
    url = spark.conf.get(f"{JDBC_CONFIG_PREFIX}url", None)
    if not url:
        return None
    credentials = {
        name: spark.conf.get(f"{JDBC_CONFIG_PREFIX}{name}", None)
        for name in ("user", "password")
    }
    return jdbc.Database(
        url, {name: value for name, value in credentials.items() if value}
    )


def publish_external(
    tables: Tables, database: jdbc.Database, output: str, as_of: date
) -> DataFrame:
    """Replace the six tables and four views (materialized as tables) in a single operation.

    Returns kind, name, n and control_total for each table, view and quality check, as queried
    from the database.
    """
    spark = tables[ACCOUNTS.name].sparkSession
    valid_tables = enforce_foreign_keys(tables, output)
    tables_to_load = {spec: valid_tables[spec.name] for spec in ALL_TABLES}
    view_dfs = views.analytical_views(with_shared_aggregates(valid_tables), as_of)
    materialized_dfs = map_concurrently(
        spark, lambda name: materialize(view_dfs[name], name), view_dfs
    )
    tables_to_load |= {
        TableSpec(name, dict(df.dtypes)): df
        for name, df in zip(view_dfs, materialized_dfs)
    }
    jdbc.replace_tables(database, tables_to_load)

    def query_metrics(
        kind: str, name: str, from_clause: str, column: str | None = None
    ) -> tuple:
        control_sql = (
            f", COALESCE(SUM(CAST({column} AS DECIMAL(22, 2))), 0)" if column else ""
        )
        row_count, *total = jdbc.query(
            spark, database, f"SELECT COUNT(*){control_sql} FROM {from_clause}"
        )
        return kind, name, int(row_count), Decimal(*total) if column else None

    def violations_sql(check: quality.QualityCheck) -> str:
        relation = (
            _ACCOUNTS_WITH_CHURN_LOG if check.table is ACCOUNTS else check.table.name
        )
        return f"{relation} WHERE {check.fails}"

    metrics = [
        *(
            query_metrics("table", name, name, CONTROL_COLUMNS.get(name))
            for name in valid_tables
        ),
        *(
            query_metrics("view", name, name, column)
            for name, column in views.CONTROL_COLUMNS.items()
        ),
        *(
            query_metrics("check", check.name, violations_sql(check))
            for check in quality.CHECKS
        ),
    ]
    schema = "kind string, name string, n bigint, control_total decimal(22,2)"
    return spark.createDataFrame(metrics, schema)


def enforce_foreign_keys(tables: Tables, output: str) -> Tables:
    """Return the tables filtered to rows that satisfy their foreign keys.

    Orphan rows are quarantined in ``output/held_back`` with a rejection reason.
    """
    quality.validate_keys(tables)
    valid_tables = {spec.name: tables[spec.name] for spec in ALL_TABLES}
    rejected_tables = {}
    for spec in filter(jdbc.has_foreign_key, ALL_TABLES):
        foreign_key = spec.parent.key
        parent_keys_df = valid_tables[spec.parent.name].selectExpr(
            foreign_key, "true AS has_parent"
        )
        joined_df = salted_join(
            tables[spec.name], parent_keys_df, [foreign_key], "left", spread_by=spec.key
        )
        joined_df = materialize(joined_df, f"admitted-{spec.name}")
        valid_tables[spec.name] = joined_df.filter("has_parent").select(*spec.columns)
        orphans_df = joined_df.filter("has_parent IS NULL").select(*spec.columns)
        rejected_tables[spec.name] = with_columns(
            orphans_df, reason=f"'its {foreign_key} is not loaded'"
        )
    spark = tables[ACCOUNTS.name].sparkSession
    with replacement(spark, output, QUARANTINE_DIR) as folder:
        map_concurrently(
            spark,
            lambda name: rejected_tables[name].write.parquet(f"{folder}/{name}"),
            rejected_tables,
        )
    return valid_tables


def _opened(
    spark: SparkSession, target: jdbc.Database | None
) -> AbstractContextManager:
    target = target or get_configured_database(spark)
    return nullcontext(target) if target else jdbc.trial_database(spark)
