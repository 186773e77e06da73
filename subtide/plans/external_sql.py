"""DuckDB reference query for ``external``."""

from subtide.schemas import ALL_TABLES, EXPORT_TABLES, TableSpec


def _valid_foreign_key_rows_sql(spec: TableSpec) -> str:
    """Build a SQL relation of the table's rows that satisfy its foreign keys."""
    if spec.parent is None or spec not in EXPORT_TABLES:
        return spec.name
    return f"(FROM {spec.name} SEMI JOIN {_valid_foreign_key_rows_sql(spec.parent)} USING ({spec.parent.key}))"


LOAD_EXTERNAL_DATABASE = " UNION ALL ".join(
    f"""SELECT *, rows_in - rows_loaded AS rows_held_back FROM (
        SELECT
            '{spec.name}' AS table_name,
            (SELECT count(*) FROM {spec.name}) AS rows_in,
            (SELECT count(*) FROM {_valid_foreign_key_rows_sql(spec)}) AS rows_loaded
    )""" for spec in ALL_TABLES
)
