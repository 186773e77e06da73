"""Read an export of five CSV files of any size. Each may be a folder of part files with headers."""

from collections import defaultdict
from functools import reduce

from pyspark.sql import DataFrame, SparkSession

from subtide.concurrency import map_concurrently
from subtide.functions import csv_text
from subtide.functions.columns import alias_exprs
from subtide.schemas import EXPORT_TABLES, Tables, TableSpec
from subtide.sources.csv_records import file_path, read_records
from subtide.sources.files import Folder
from subtide.sources.scratch import create_scratch_folder

# Spark's readers skip files whose names start with these prefixes.
_HIDDEN_PREFIXES = ("_", ".")


def read_csv_export(spark: SparkSession, export_dir: str) -> Tables:
    """Read the five raw tables from a folder of CSV files, checking first that all five exist."""
    paths = {
        spec: find_csv(spark, export_dir, spec.file_keyword) for spec in EXPORT_TABLES
    }
    raw_dfs = map_concurrently(
        spark, lambda spec: scan_csv(spark, paths[spec], spec), EXPORT_TABLES
    )
    return {spec.name: df for spec, df in zip(EXPORT_TABLES, raw_dfs)}


def find_csv(spark: SparkSession, export_dir: str, keyword: str) -> str:
    """Return the first .csv path, by name, whose lowercased file name contains the keyword."""
    names = Folder(spark, export_dir).names()
    matches = [
        name for name in names if name.endswith(".csv") and keyword in name.lower()
    ]
    if not matches:
        raise FileNotFoundError(
            f"{export_dir} has no .csv file with '{keyword}' in its name."
        )
    return f"{export_dir}/{min(matches)}"


def scan_csv(spark: SparkSession, path: str, spec: TableSpec) -> DataFrame:
    """Read a CSV file as a raw table: line_no, then the table's columns as untrimmed strings.

    line_no numbers the records after the header from 1. Header matching ignores case, surrounding
    whitespace and column order. Extra columns are dropped and missing ones are null, but a missing
    id column raises a ValueError.

    ``path`` may be a folder of part files, each with its own header. They are read as one file, in
    file name order; empty parts and markers such as _SUCCESS are ignored. A folder that contains a
    non-hidden subfolder or a hidden .csv file is rejected.
    """
    if Folder(spark, path).exists():
        _require_readable_parts(spark, path)
    elif path.rpartition("/")[2].startswith(_HIDDEN_PREFIXES):
        path = Folder(spark, create_scratch_folder(spark, "csv-file")).add_copy(
            path, f"{spec.name}.csv"
        )
    records_df = read_records(spark, path)
    files_by_header = defaultdict(list)
    headers_df = records_df.filter("line_no = 0").selectExpr(
        "file", csv_text.normalize_column_names("fields")
    )
    for file, header in headers_df.collect() or [("", [])]:
        if missing_columns := [name for name in spec.id_columns if name not in header]:
            raise ValueError(
                f"{file_path(path, file)} has no column {' or '.join(missing_columns)}."
            )
        files_by_header[tuple(header)].append(file)

    def project_to_schema(header: tuple[str, ...]) -> DataFrame:
        positions = {
            name: header.index(name) + 1 if name in header else 0
            for name in spec.columns
        }
        column_exprs = {
            name: csv_text.get_field("fields", str(position))
            for name, position in positions.items()
        }
        df = (
            records_df.filter(records_df["file"].isin(files_by_header[header]))
            if len(files_by_header) > 1
            else records_df
        )
        return df.filter("line_no > 0").select("line_no", *alias_exprs(**column_exprs))

    return reduce(DataFrame.union, map(project_to_schema, files_by_header))


def _require_readable_parts(spark: SparkSession, folder: str) -> None:
    for name in Folder(spark, folder).names():
        entry = f"{folder}/{name}"
        if (
            name.endswith(".csv")
            if name.startswith(_HIDDEN_PREFIXES)
            else Folder(spark, entry).exists()
        ):
            raise ValueError(
                f"{entry} would not be read: parts must be files that are not hidden."
            )
