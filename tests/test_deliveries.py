"""Tests for ingesting delivered folders against a per-file read with Python's csv module.

The malformed files in this module are synthetic.
"""

import csv
import io
from collections import Counter, defaultdict

import pytest

from subtide.plans import deliveries
from subtide.schemas import EXPORT_TABLES, TableSpec
from tests.helpers import (
    assert_same_rows,
    make_df,
    run_sql,
    collect_tuples,
    write_tables,
)

COMPLETE_DELIVERY = {
    "Account List [1].csv": '\ufeff\r\n" Account ID ",Seats,seats,by\r\n\r\na,5,9,x\r\nb\r\n \r\n',
    "subscriptions.csv": "account_id,subscription_id\na,s\nnobody,t",
    "features.csv": "usage_id,subscription_id\nu,s\nv,t\nu,s\n",
    "tickets.csv": "ticket_id,account_id,\n",
    "churn.csv": 'churn_event_id,account_id,feedback_text\nc,a,"said ""no"",\r\n\r\nC:\\"\n',
}


def make_folder_rows(folder_name: str, files: dict[str, str | None]) -> list[dict]:
    return [
        {"file_path": f"inbox/{folder_name}/{file_name}", "content": content}
        for file_name, content in files.items()
        if content is not None
    ]


EDGE_CASE_FILES = [
    *make_folder_rows(
        "complete",
        {
            **COMPLETE_DELIVERY,
            "accounts_old.csv": "x",
            "ACCOUNTS.CSV": "x",
            "_DONE": "",
        },
    ),
    *make_folder_rows(
        "no tickets",
        {**COMPLETE_DELIVERY, "tickets.csv": None, "tickets.txt": "ticket_id"},
    ),
    *make_folder_rows(
        "no parent", {**COMPLETE_DELIVERY, "features.csv": "usage_id\nu\n"}
    ),
    *make_folder_rows("empty file", {**COMPLETE_DELIVERY, "churn.csv": ""}),
    *make_folder_rows(
        "twice",
        {
            **COMPLETE_DELIVERY,
            "A churn account.csv": "churn_event_id,account_id\nc,a\n",
        },
    ),
    *make_folder_rows(
        "stale",
        {
            **COMPLETE_DELIVERY,
            "tickets.csv": "",
            "tickets_old.csv": "ticket_id,account_id",
        },
    ),
    *make_folder_rows(
        "a+b 100%",
        {
            **COMPLETE_DELIVERY,
            "_tickets.csv": "ticket_id,account_id\nt,a",
            ".x.csv": "",
        },
    ),
    *make_folder_rows("nested/unrelated", {"notes.csv": "a,b\n1,2\n"}),
]


@pytest.fixture(scope="module", params=["sample", "odd", "empty"])
def data_dir(request, sample_dir, empty_dir, tmp_path_factory) -> str:
    if request.param == "odd":
        return write_tables(
            tmp_path_factory.mktemp("deliveries"), csv_files=EDGE_CASE_FILES
        )
    return sample_dir if request.param == "sample" else empty_dir


def read_expected_deliveries(data_dir: str):
    """Yield (folder, table spec, matching file names, header, record dicts), parent tables first."""
    files_by_folder = defaultdict(dict)
    for path, content in run_sql(data_dir, "FROM csv_files")[1]:
        folder, _, name = path.rpartition("/")
        files_by_folder[folder][name] = content
    for folder, files in files_by_folder.items():
        for spec in EXPORT_TABLES:
            file_names = sorted(
                n for n in files if n[-4:] == ".csv" and spec.file_keyword in n.lower()
            )
            text = files[file_names[0]].removeprefix("\ufeff") if file_names else ""
            rows = [row for row in csv.reader(io.StringIO(text, newline="")) if row]
            header = [
                name.strip().lower().replace(" ", "_") for name in (rows or [[]])[0]
            ]
            records = [dict(reversed(list(zip(header, row)))) for row in rows[1:]]
            yield folder, spec, file_names, header, records


def get_valid_ids(
    spec: TableSpec, records: list[dict], parent_ids: set[str]
) -> set[str]:
    first_parent_by_id = {}
    for record in records:
        ids = [record.get(name, "").strip() for name in spec.id_columns]
        first_parent_by_id.setdefault(ids[0], ids[-1])
    invalid_ids = ("", "nan", "NaN", "None", spec.key)
    valid = {
        row_id: parent_id
        for row_id, parent_id in first_parent_by_id.items()
        if row_id not in invalid_ids
    }
    return {
        row_id
        for row_id, parent_id in valid.items()
        if not spec.parent or parent_id in parent_ids
    }


def test_scan_csv_cells(spark, data_dir):
    expected = [
        (
            spec.name,
            f"{folder}/{file_names[0]}",
            line_no,
            column,
            record.get(column) or None,
        )
        for folder, spec, file_names, _, records in read_expected_deliveries(data_dir)
        for line_no, record in enumerate(records, 1)
        for column in spec.columns
    ]
    assert_same_rows(
        collect_tuples(deliveries.scan_csv_cells(spark, data_dir)), expected
    )


def test_schema_drift(spark, data_dir):
    expected = []
    for folder, spec, file_names, header, _ in read_expected_deliveries(data_dir):
        findings = {
            "ignored_file": file_names[1:],
            "missing_column": set(spec.columns) - set(header),
            "extra_column": set(header) - set(spec.columns),
        }
        for finding, details in (
            findings if file_names else {"no_file": [spec.file_keyword]}
        ).items():
            expected += [(folder, spec.name, finding, detail) for detail in details]
    assert_same_rows(
        collect_tuples(deliveries.csv_schema_drift(spark, data_dir)), expected
    )


def test_ingestion(spark, data_dir, tmp_path):
    tables = list(read_expected_deliveries(data_dir))
    rejected_folders = {
        folder
        for folder, spec, _, header, _ in tables
        if {*spec.id_columns} - {*header}
    }
    expected, valid_ids = [], {}
    for folder, spec, file_names, _, records in tables:
        valid_ids[folder, spec] = get_valid_ids(
            spec, records, valid_ids.get((folder, spec.parent))
        )
        counts = (
            (None, None)
            if folder in rejected_folders
            else (len(records), len(valid_ids[folder, spec]))
        )
        selected_file = min(file_names, default=None)
        expected.append(
            (folder, spec.name, selected_file, folder not in rejected_folders, *counts)
        )

    receipts = deliveries.ingest_csv_folders(spark, data_dir, str(tmp_path))
    assert_same_rows(collect_tuples(receipts), expected)
    for spec in EXPORT_TABLES:
        written = deliveries.read_ingested(spark, str(tmp_path), spec.name)
        assert dict(written.dtypes) == {"folder": "string", **spec.columns}
        assert Counter(collect_tuples(written, "folder", spec.key)) == Counter(
            (folder, row_id)
            for (folder, table), ids in valid_ids.items()
            for row_id in ids
            if table is spec and folder not in rejected_folders
        )


def test_redelivered_folder_overwrites_only_its_own_rows(spark, tmp_path):
    output_dir = str(tmp_path)
    initial_files = make_folder_rows("one", COMPLETE_DELIVERY) + make_folder_rows(
        "two", COMPLETE_DELIVERY
    )
    deliveries.ingest_files(make_df(spark, "csv_files", initial_files), output_dir)
    redelivered_files = make_folder_rows(
        "two", {**COMPLETE_DELIVERY, "features.csv": "usage_id,subscription_id\n"}
    )
    deliveries.ingest_files(make_df(spark, "csv_files", redelivered_files), output_dir)

    usage = deliveries.read_ingested(spark, output_dir, "feature_usage")
    assert collect_tuples(usage, "folder", "usage_id") == [("inbox/one", "u")]
    assert deliveries.read_ingested(spark, output_dir, "accounts").count() == 4
    log = deliveries.read_ingested(spark, output_dir, "data_quality_log")
    assert set(collect_tuples(log.filter("table_name LIKE 'feature%'"))) == {
        ("inbox/one", "feature", "exact duplicate rows removed", 1),
        ("inbox/one", "feature_usage", "orphan subscription_id removed", 1),
    }


def test_rejected_redelivery_preserves_existing_rows(spark, tmp_path):
    for files in (COMPLETE_DELIVERY, {**COMPLETE_DELIVERY, "tickets.csv": None}):
        deliveries.ingest_files(
            make_df(spark, "csv_files", make_folder_rows("one", files)), str(tmp_path)
        )
    assert spark.read.parquet(f"{tmp_path}/accounts").count() == 2
    assert (
        collect_tuples(spark.read.parquet(f"{tmp_path}/receipts"), "accepted")
        == [(False,)] * 5
    )


def test_ingests_folders_from_disk_and_reports_missing_files_and_columns(
    spark, tmp_path
):
    for file in EDGE_CASE_FILES:
        path = tmp_path / file["file_path"]
        path.parent.mkdir(parents=True, exist_ok=True)
        path.write_bytes(file["content"].encode())
    output_dir = str(tmp_path / "output")
    deliveries.ingest_csv_folders(spark, str(tmp_path / "inbox"), output_dir, csv=True)

    parquet_dir = write_tables(tmp_path / "gathered", csv_files=EDGE_CASE_FILES)
    for job in (deliveries.csv_schema_drift, deliveries.scan_csv_cells):
        csv_rows = collect_tuples(job(spark, str(tmp_path / "inbox"), csv=True))
        relative_path_rows = [
            str(row).replace(f"file:{tmp_path}/", "") for row in csv_rows
        ]
        assert sorted(relative_path_rows) == sorted(
            map(str, collect_tuples(job(spark, parquet_dir)))
        )

    receipts = deliveries.read_ingested(spark, output_dir, "receipts")
    incomplete_tables = receipts.filter("size(lacks) > 0 AND folder LIKE '%/no %'")
    assert sorted(collect_tuples(incomplete_tables, "table_name", "lacks")) == [
        ("feature_usage", ["subscription_id"]),
        ("support_tickets", ["file"]),
    ]
    events = deliveries.read_ingested(spark, output_dir, "churn_events")
    assert collect_tuples(
        events.filter("folder LIKE '%/complete'"), "feedback_text"
    ) == [('said "no",\r\n\r\nC:\\',)]
