"""Jobs that validate, read and ingest folders of delivered CSV files.

``data_dir`` contains the ``csv_files`` table or, if ``csv`` is set, the delivered folders.
"""

from collections.abc import Sequence
from functools import partial

from pyspark.sql import DataFrame, SparkSession

from subtide.concurrency import map_concurrently
from subtide.functions.columns import with_columns
from subtide.operators import cleaning_audit as audit
from subtide.operators.lookups import materialize_lookup
from subtide.operators.reshape import union_all
from subtide.plans.cleaning import QUALITY_LOG
from subtide.schemas import EXPORT_TABLES, Tables
from subtide.sources import deliveries
from subtide.sources.files import escape_glob
from subtide.sources.outputs import Output
from subtide.sources.scratch import materialize, resolve_output_folder

RECEIPTS_DIR = "receipts"

_FOLDER_KEYS = ["folder"]


def csv_schema_drift(
    spark: SparkSession, data_dir: str, csv: bool = False
) -> DataFrame:
    """Report missing or ignored files and missing or extra columns per folder, before loading."""
    return deliveries.detect_schema_drift(_read_files(spark, data_dir, csv))


def scan_csv_cells(spark: SparkSession, data_dir: str, csv: bool = False) -> DataFrame:
    """Return every raw cell value in the selected files, with its column name."""
    files = _read_files(spark, data_dir, csv)
    return deliveries.explode_cells(
        deliveries.read_records(files, deliveries.choose_files(files))
    )


def ingest_csv_folders(
    spark: SparkSession,
    data_dir: str,
    output: str | None = None,
    csv: bool = False,
    date_formats: Sequence[str] = (),
) -> DataFrame:
    """Clean every complete folder into five typed tables, and reject incomplete folders.

    See ``ingest_files``. ``output/receipts`` records what each rejected folder is missing.
    """
    output = resolve_output_folder(spark, output, "deliveries")
    return ingest_files(_read_files(spark, data_dir, csv), output, date_formats).drop(
        "lacks"
    )


def ingest_files(
    files: DataFrame, output: str, date_formats: Sequence[str] = ()
) -> DataFrame:
    """Clean every complete folder into five typed tables and a quality log, all in one job.

    Returns a receipt per folder and table: the selected file, whether the folder was accepted, the
    counts of rows read and kept, and what the table is missing (``lacks``).

    Accepted deliveries are upserted by folder, replacing that folder's existing rows and rewriting
    only the files that contain them. A rejected folder gets new receipts but keeps the rows from
    its last accepted delivery. The tables, log and receipts are updated atomically.
    """
    spark = files.sparkSession
    validation_results = materialize(
        deliveries.validate_folders(deliveries.choose_files(files)), "folders"
    )
    records = materialize(
        deliveries.read_records(files, validation_results.filter("accepted")),
        "records",
        ["table_name"],
    )
    raw_tables = {
        spec.name: deliveries.to_raw_table(records, spec) for spec in EXPORT_TABLES
    }
    audited = audit.audit_export(raw_tables, _FOLDER_KEYS, date_formats)

    receipts = materialize(_build_receipts(validation_results, audited), "receipts")
    accepted_folders = materialize_lookup(
        validation_results.filter("accepted").select("folder").distinct(), "accepted"
    )
    output_tables = {
        **audit.kept_tables(audited, _FOLDER_KEYS),
        QUALITY_LOG: audit.quality_log(audited, _FOLDER_KEYS),
    }
    with Output(spark, output).update() as update:
        upsert = partial(update.upsert, key="folder", keys=accepted_folders)
        map_concurrently(
            spark, lambda name: upsert(name, output_tables[name]), output_tables
        )
        update.upsert(RECEIPTS_DIR, receipts, "folder")
    return receipts


def read_ingested(spark: SparkSession, output: str, name: str) -> DataFrame:
    """Read one of the five tables, the quality log or the receipts from its Parquet folder."""
    return spark.read.parquet(f"{escape_glob(output)}/{name}")


def _read_files(spark: SparkSession, data_dir: str, csv: bool) -> DataFrame:
    return (deliveries.read_files if csv else deliveries.read_file_table)(
        spark, data_dir
    )


def _build_receipts(validation_results: DataFrame, audited: Tables) -> DataFrame:
    audit_counts = union_all(
        audit.tally(audited[spec.name], spec, _FOLDER_KEYS) for spec in EXPORT_TABLES
    )
    return with_columns(
        validation_results.join(audit_counts, ["folder", "table_name"], "left"),
        rows_read="IF(accepted, coalesce(rows_in, 0), NULL)",
        rows_kept="IF(accepted, coalesce(rows_kept, 0), NULL)",
    ).select(
        "folder",
        "table_name",
        "file_name",
        "accepted",
        "rows_read",
        "rows_kept",
        "lacks",
    )
