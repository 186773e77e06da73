"""Read folders of delivered CSV files, where each folder is a separate small export.

There can be millions of files with differing headers, so they are not opened individually. They
are loaded as (file_path, content) rows, then selected, validated and parsed with ordinary
aggregations and joins. For one export of a few very large files, see ``csv_export``.
"""

from collections.abc import Iterable

from pyspark.sql import DataFrame, SparkSession

from subtide.concurrency import map_concurrently
from subtide.functions import csv_text
from subtide.functions.columns import unpivot_expr, alias_exprs, with_columns
from subtide.schemas import EXPORT_TABLES, TableSpec
from subtide.sources.files import Folder, find_hidden_files, escape_glob
from subtide.sources.outputs import create_empty_df
from subtide.sources.scratch import create_scratch_folder

_CONTENT_WITHOUT_BOM = csv_text.strip_bom("content")


def read_files(spark: SparkSession, inbox: str) -> DataFrame:
    """Recursively load a folder's files as (file_path, content). Only CSV files are opened.

    Subfolders whose names start with a dot or an underscore are treated as not yet delivered.
    """
    reader = spark.read.format("binaryFile").option("recursiveFileLookup", True)
    files_df = reader.load(escape_glob(inbox))
    is_csv = "endswith(_metadata.file_name, '.csv')"
    csv_df = files_df.filter(is_csv).selectExpr("path", "CAST(content AS STRING)")
    # Empty files are listed but produce no row, and they must remain candidates for selection.
    unread_df = (
        _list_input_files(files_df)
        .join(csv_df, "path", "left_anti")
        .selectExpr("path", "''")
    )
    return (
        csv_df.union(unread_df)
        .union(_read_hidden_csv_files(spark, inbox))
        .toDF("file_path", "content")
    )


def _list_input_files(df: DataFrame) -> DataFrame:
    """Return Spark's existing input file listing for ``df`` as a DataFrame."""
    spark, jvm = df.sparkSession, df.sparkSession._jvm
    input_files = jvm.scala.collection.immutable.ArraySeq.unsafeWrapArray(
        df._jdf.inputFiles()
    )
    uris = spark._jsparkSession.createDataset(
        input_files, jvm.org.apache.spark.sql.Encoders.STRING()
    )
    path_sql = "regexp_replace(url_decode(replace(value, '+', '%2B')), '^([^/]+):///', '$1:/') AS path"
    return DataFrame(uris.toDF(), spark).selectExpr(path_sql)


def _read_hidden_csv_files(spark: SparkSession, inbox: str) -> DataFrame:
    """Read the hidden CSV files that Spark would skip by copying them to non-hidden names."""
    paths = find_hidden_files(spark, inbox, ".csv")
    if not paths:
        return create_empty_df(spark, "path string, content string")
    scratch_folder = Folder(spark, create_scratch_folder(spark, "csv-files"))
    map_concurrently(
        spark, lambda i: scratch_folder.add_copy(paths[i], str(i)), range(len(paths))
    )
    paths_df = spark.createDataFrame(list(enumerate(paths)), "number int, path string")
    contents_df = spark.read.load(
        escape_glob(scratch_folder.path), "binaryFile"
    ).selectExpr(
        "CAST(_metadata.file_name AS INT) AS number", "CAST(content AS STRING)"
    )
    return paths_df.join(contents_df, "number", "left").selectExpr(
        "path", "coalesce(content, '')"
    )


def read_file_table(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read files that were already ingested into the ``csv_files`` table."""
    reader = spark.read.schema("file_path string, content string")
    return reader.parquet(f"{escape_glob(data_dir)}/csv_files.parquet")


def choose_files(files_df: DataFrame) -> DataFrame:
    """Select a source file (file_name, file_path, header) for each folder and table_name.

    A file qualifies if it ends in .csv and its name contains the table's keyword, ignoring case.
    The first by name is selected; the three columns are null if none qualifies.
    """
    first_record_sql = f"IF(endswith(file_path, '.csv'), {csv_text.first_record(_CONTENT_WITHOUT_BOM)}, NULL)"
    header_sql = f"{csv_text.parse_header('first_record')} AS header"
    headers_df = with_columns(files_df, first_record=first_record_sql).selectExpr(
        "file_path", header_sql
    )
    return _select_first_candidates(_find_candidate_files(headers_df)).select(
        "folder", "table_name", "file.*"
    )


def detect_schema_drift(files_df: DataFrame) -> DataFrame:
    """Report each folder's missing or ignored files and missing or extra columns."""
    keyword_sql = _case_by_table_sql(
        {spec: f"'{spec.file_keyword}'" for spec in EXPORT_TABLES}
    )
    expected_sql = _expected_columns_sql()
    findings_sql = (
        f"map('no_file', IF(file_path IS NULL, array({keyword_sql}), NULL),"
        f" 'missing_column', array_except({expected_sql}, header),"
        f" 'extra_column', array_except(header, {expected_sql}))"
    )
    findings_df = (
        choose_files(files_df)
        .selectExpr(
            "folder", "table_name", f"explode({findings_sql}) AS (finding, details)"
        )
        .selectExpr("folder", "table_name", "finding", "explode(details) AS detail")
    )
    candidates_df = _find_candidate_files(files_df.select("file_path")).filter(
        "file IS NOT NULL"
    )
    ignored_df = candidates_df.join(
        _select_first_candidates(candidates_df), candidates_df.columns, "left_anti"
    )
    return findings_df.union(
        ignored_df.selectExpr(
            "folder", "table_name", "'ignored_file'", "file.file_name"
        )
    )


def validate_folders(selected_df: DataFrame) -> DataFrame:
    """Add ``lacks`` (per table) and ``accepted`` (per folder) to the ``choose_files`` result.

    The whole folder is rejected if a table has no file or a file is missing an id column.
    """
    id_columns_sql = _case_by_table_sql(
        {spec: _string_array_sql(spec.id_columns) for spec in EXPORT_TABLES}
    )
    missing_sql = (
        f"IF(file_path IS NULL, array('file'), array_except({id_columns_sql}, header))"
    )
    return with_columns(
        with_columns(selected_df, lacks=missing_sql),
        accepted="every(size(lacks) = 0) OVER (PARTITION BY folder)",
    )


def read_records(files_df: DataFrame, selected_df: DataFrame) -> DataFrame:
    """Parse the selected files into a 1-based record_no and ``cells`` in table column order.

    A file's content is a single value, so one task has to split it into records. The records are
    then repartitioned so that a very large file does not skew the later stages.
    """
    positions_sql = csv_text.column_positions("header", _expected_columns_sql())
    layouts_df = selected_df.selectExpr(
        "file_path", "folder", "table_name", f"{positions_sql} AS positions"
    )
    records_sql = f"posexplode({csv_text.split_records(_CONTENT_WITHOUT_BOM)}) AS (record_no, record)"
    repartitioned_df = (
        files_df.join(layouts_df, "file_path")
        .selectExpr(*layouts_df.columns, records_sql)
        .filter("record_no > 0")
        .repartition("file_path", "record_no")
    )
    cells_sql = f"transform(positions, position -> {csv_text.get_field('fields', 'position')}) AS cells"
    return with_columns(
        repartitioned_df, fields=csv_text.split_fields("record")
    ).selectExpr(
        "folder",
        "table_name",
        "file_path",
        "CAST(record_no AS BIGINT) AS record_no",
        cells_sql,
    )


def explode_cells(records_df: DataFrame) -> DataFrame:
    """Explode ``read_records`` output to one untrimmed cell per record and expected column."""
    cells_sql = (
        f"inline(arrays_zip({_expected_columns_sql()}, cells)) AS (column_name, cell)"
    )
    return records_df.selectExpr("table_name", "file_path", "record_no", cells_sql)


def to_raw_table(records_df: DataFrame, spec: TableSpec) -> DataFrame:
    """Extract one raw table for cleaning from ``read_records`` output, keeping ``folder``."""
    column_exprs = (
        f"cells[{index}] AS {name}" for index, name in enumerate(spec.columns)
    )
    table_df = records_df.filter(f"table_name = '{spec.name}'")
    return table_df.selectExpr("folder", "record_no AS line_no", *column_exprs)


def _find_candidate_files(files_df: DataFrame) -> DataFrame:
    """Return a row per file and table_name, with its folder. ``file`` is null for non-matches."""
    with_folder_df = files_df.selectExpr(
        "regexp_extract(file_path, '(?s)^(.*)/') AS folder",
        "struct(substring_index(file_path, '/', -1) AS file_name, *) AS file",
    )
    csv_name_sql = "IF(endswith(file.file_name, '.csv'), lower(file.file_name), NULL)"
    candidate_exprs = {
        spec.name: f"IF(contains(csv_name, '{spec.file_keyword}'), file, NULL)"
        for spec in EXPORT_TABLES
    }
    return with_columns(with_folder_df, csv_name=csv_name_sql).selectExpr(
        "folder", unpivot_expr(candidate_exprs, "table_name", "file")
    )


def _select_first_candidates(candidates_df: DataFrame) -> DataFrame:
    return candidates_df.groupBy("folder", "table_name").agg(
        *alias_exprs(file="min(file)")
    )


def _expected_columns_sql() -> str:
    return _case_by_table_sql(
        {spec: _string_array_sql(spec.columns) for spec in EXPORT_TABLES}
    )


def _case_by_table_sql(values: dict[TableSpec, str]) -> str:
    branches = " ".join(
        f"WHEN '{spec.name}' THEN {value}" for spec, value in values.items()
    )
    return f"CASE table_name {branches} END"


def _string_array_sql(columns: Iterable[str]) -> str:
    return "array('" + "', '".join(columns) + "')"
