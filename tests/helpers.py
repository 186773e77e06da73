"""Helpers for building small test tables and comparing results."""

import csv
import glob
import importlib
import importlib.util
import math
from collections.abc import Iterable, Iterator
from contextlib import contextmanager
from pathlib import Path

import duckdb
import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession

from subtide.schemas import ALL_TABLES, EXPORT_TABLES, TableSpec

CSV_FILES = TableSpec("csv_files", {"file_path": "string", "content": "string"})
SPECS = {
    spec.name: spec
    for spec in (*ALL_TABLES, *(t.raw for t in EXPORT_TABLES), CSV_FILES)
}

# Simulate cluster-scale data by disabling automatic broadcast joins and partition coalescing.
LARGE_DATA_SETTINGS = {
    "spark.sql.autoBroadcastJoinThreshold": "-1",
    "spark.sql.adaptive.coalescePartitions.enabled": "false",
}

_ARROW_TYPES = {
    "string": pa.string(),
    "int": pa.int32(),
    "bigint": pa.int64(),
    "date": pa.date32(),
    "timestamp_ntz": pa.timestamp("us"),
    "decimal(12,2)": pa.decimal128(12, 2),
    "decimal(10,2)": pa.decimal128(10, 2),
    "decimal(3,1)": pa.decimal128(3, 1),
}


def make_arrow_table(table_name: str, rows: list[dict]) -> pa.Table:
    """Build an Arrow table from strings or numbers. Keys default to 1, 2, 3; other columns to null."""
    spec = SPECS[table_name]
    assert all(set(row) <= set(spec.columns) for row in rows)
    keyed_rows = [{spec.key: row_id, **row} for row_id, row in enumerate(rows, 1)]

    def build_column(column_name: str, data_type: str) -> pa.Array:
        values = (row.get(column_name) for row in keyed_rows)
        strings = [None if value is None else str(value) for value in values]
        return pa.array(strings, pa.string()).cast(_ARROW_TYPES[data_type])

    return pa.table(
        {
            name: build_column(name, data_type)
            for name, data_type in spec.columns.items()
        }
    )


def make_df(spark: SparkSession, table_name: str, rows: list[dict]) -> DataFrame:
    return spark.createDataFrame(
        make_arrow_table(table_name, rows), SPECS[table_name].ddl
    )


def make_tables(spark: SparkSession, **rows: list[dict]) -> dict[str, DataFrame]:
    """Build the six typed tables. Omitted tables are empty."""
    return {
        spec.name: make_df(spark, spec.name, rows.get(spec.name, []))
        for spec in ALL_TABLES
    }


def make_export(spark: SparkSession, **rows: list[dict]) -> dict[str, DataFrame]:
    """Build the five raw tables. Omitted tables are empty."""
    return {
        t.name: make_df(spark, t.raw.name, rows.get(t.name, [])) for t in EXPORT_TABLES
    }


def write_tables(folder: Path, **rows: list[dict]) -> str:
    """Write every input table to ``folder`` as Parquet. Omitted tables are empty."""
    folder.mkdir(parents=True, exist_ok=True)
    for name in SPECS:
        pq.write_table(
            make_arrow_table(name, rows.get(name, [])), folder / f"{name}.parquet"
        )
    return str(folder)


def write_csv_export(source_dir: str, folder: Path) -> str:
    """Export the five raw tables in ``source_dir`` as CSV and symlink its event log next to them."""
    folder.mkdir()
    (folder / "product_events.parquet").symlink_to(
        f"{source_dir}/product_events.parquet"
    )
    for spec in EXPORT_TABLES:
        records = pq.read_table(f"{source_dir}/{spec.raw.name}.parquet").sort_by(
            "line_no"
        )
        with (folder / f"crm_{spec.name}.csv").open(
            "w", newline="", encoding="utf-8"
        ) as file:
            writer = csv.writer(file)
            writer.writerow(name.replace("_", " ").title() for name in spec.columns)
            writer.writerows(
                [row[name] for name in spec.columns] for row in records.to_pylist()
            )
    return str(folder)


def get_reference_sql(job) -> str | None:
    """Return a job's DuckDB reference query, or None if it has none."""
    module_name = f"{job.__module__}_sql"
    if importlib.util.find_spec(module_name) is None:
        return None
    return getattr(importlib.import_module(module_name), job.__name__.upper(), None)


def run_sql(data_dir: str, sql: str) -> tuple[list[str], list[tuple]]:
    """Run a DuckDB query on the tables in ``data_dir`` and return its column names and rows."""
    with duckdb.connect() as connection:
        for name in SPECS:
            path = f"{glob.escape(data_dir)}/{name}.parquet"
            connection.execute(f"CREATE VIEW {name} AS FROM '{path}'")
        result = connection.execute(sql)
        return [column[0] for column in result.description], result.fetchall()


def csv_records(folder: str) -> tuple[list[str], list[list[str]]]:
    """Read a report's CSV part files without Spark and return their shared header and records."""
    headers, records = [], []
    for part_path in sorted(Path(folder).glob("part-*.csv")):
        with part_path.open(newline="", encoding="utf-8") as file:
            header, *part_records = csv.reader(file)
        headers.append(header)
        records += part_records
    assert all(header == headers[0] for header in headers)
    return headers[0], records


def collect_tuples(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect rows as tuples in order, optionally selecting only the given columns."""
    return [
        tuple(row) for row in (df.selectExpr(*columns) if columns else df).collect()
    ]


def assert_same_rows(actual: Iterable[tuple], expected: Iterable[tuple]) -> None:
    """Assert that the rows are equal, ignoring order and floating-point rounding error."""

    def sort_key(row: tuple) -> list:
        return [
            (v is not None, round(v, 6) if isinstance(v, float) else v) for v in row
        ]

    def values_match(left, right) -> bool:
        if isinstance(left, float) and isinstance(right, float):
            return math.isclose(left, right, rel_tol=1e-12)
        return left == right and type(left) is type(right)

    actual = sorted(actual, key=sort_key)
    expected = sorted(expected, key=sort_key)
    assert len(actual) == len(
        expected
    ), f"{len(actual)} rows instead of {len(expected)}"
    for row, expected_row in zip(actual, expected):
        assert len(row) == len(expected_row) and all(
            map(values_match, row, expected_row)
        ), f"{row} != {expected_row}"


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    columns, rows = run_sql(data_dir, sql)
    assert result.columns == columns
    assert_same_rows(collect_tuples(result), rows)


@contextmanager
def settings(spark: SparkSession, changes: dict[str, str]) -> Iterator[None]:
    """Temporarily override Spark session settings, restoring them on exit."""
    original_values = {name: spark.conf.get(name, None) for name in changes}
    for name, value in changes.items():
        spark.conf.set(name, value)
    try:
        yield
    finally:
        for name, value in original_values.items():
            if value is None:
                spark.conf.unset(name)
            else:
                spark.conf.set(name, value)
