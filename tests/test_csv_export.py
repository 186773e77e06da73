"""Tests for reading large CSV files split into many blocks. The malformed files are synthetic."""

import csv
import io
import random

import pytest

from subtide.schemas import CHURN_EVENTS
from subtide.sources import csv_records
from subtide.sources.csv_export import find_csv, scan_csv
from tests.helpers import settings, collect_tuples

HEADER = "churn_event_id,account_id,feedback_text\n"
COLUMNS = ("churn_event_id", "account_id", "feedback_text")
SMALL_PARTITION_SETTINGS = {
    "spark.sql.files.maxPartitionBytes": "300",
    "spark.sql.files.openCostInBytes": "0",
    "spark.sql.files.maxPartitionNum": "16",
    "spark.sql.execution.arrow.maxRecordsPerBatch": "7",
}


def scan(spark, folder, text: str):
    path = folder / "_Churn [final].csv"
    path.write_bytes(text.encode())
    with settings(spark, SMALL_PARTITION_SETTINGS):
        return scan_csv(spark, str(path), CHURN_EVENTS).orderBy("line_no")


@pytest.mark.parametrize("line_end", ["\n", "\r\n"])
def test_records_spanning_blocks_are_read_intact_and_in_order(
    spark, tmp_path, line_end
):
    rng = random.Random(3)
    fragments = [
        '""',
        ",",
        "\n",
        "\r\n",
        "\n\n",
        "text",
        "é",
        ',"",',
        "plain line\n" * 70,
    ]

    def generate_field() -> str:
        quoted = (
            '"'
            + "".join(rng.choices(fragments, [9] * 8 + [1], k=rng.randint(0, 5)))
            + '"'
        )
        return rng.choice([quoted, quoted, "plain", '5" disk', ""])

    records = (
        f"{event_id},{generate_field()},{generate_field()}" for event_id in range(150)
    )
    text = HEADER + line_end.join(records)
    _, *expected = csv.reader(io.StringIO(text, newline=""))
    assert collect_tuples(scan(spark, tmp_path, text), *COLUMNS) == [
        tuple(cell or None for cell in record) for record in expected
    ]


def test_record_numbers_start_at_1_and_skip_empty_lines(spark, tmp_path):
    text = "\ufeff\n Account ID ,extra,CHURN_EVENT_ID\r\n" + "".join(
        f'"a, inc",x,{event_id}\r\n\r\n' for event_id in range(3, 200, 2)
    )
    records = scan(spark, tmp_path, text)
    assert dict(records.dtypes) == CHURN_EVENTS.raw.columns
    assert collect_tuples(records, "line_no", *COLUMNS) == [
        (event_id // 2, str(event_id), "a, inc", None) for event_id in range(3, 200, 2)
    ]


@pytest.mark.parametrize(
    ("text", "complaint"),
    [
        ("churn_event_id\n1\n", "no column account_id"),
        ("", "no column churn_event_id or account_id"),
        (HEADER + '1,a,"never closed\n2,b,c\n', "ends inside a quoted field"),
    ],
)
def test_rejects_invalid_files(spark, tmp_path, text, complaint):
    with pytest.raises(ValueError, match=complaint):
        scan(spark, tmp_path, text)


def test_rejects_oversized_record_caused_by_stray_quotes(spark, tmp_path, monkeypatch):
    monkeypatch.setattr(csv_records, "MAX_RECORD_BYTES", 500)
    with pytest.raises(ValueError, match="Record 2 .* stray quote"):
        scan(spark, tmp_path, HEADER + '1,a,b\n2,a,"b\n' + "3,a,b\n" * 200 + '4,a,"b\n')


def scan_parts(spark, folder, parts: dict[str, str]):
    path = folder / "_Churn [final].csv"
    for name, text in parts.items():
        (path / name).parent.mkdir(parents=True, exist_ok=True)
        (path / name).write_bytes(text.encode())
    with settings(spark, SMALL_PARTITION_SETTINGS):
        return scan_csv(spark, str(path), CHURN_EVENTS).orderBy("line_no")


def test_part_files_with_headers_are_read_as_one_file(spark, tmp_path):
    text = "a line\n" * 60
    parts = {
        "part 0.csv": HEADER
        + "".join(f'{event_id},a,"{text}"\n' for event_id in (1, 2, 3)),
        "part!1.csv": f'\ufeffFeedback Text,account_id,churn_event_id\r\n"{text}",a,4',
        "part-2.csv": HEADER,
        "part-3.csv": "",
        "part-4.csv": HEADER + "5,a,short\n",
        "part-5.csv": HEADER + "\n6,a,short\n",
        "_SUCCESS": "",
    }
    assert collect_tuples(scan_parts(spark, tmp_path, parts), "line_no", *COLUMNS) == [
        (event_id, str(event_id), "a", text if event_id < 5 else "short")
        for event_id in range(1, 7)
    ]


@pytest.mark.parametrize(
    ("name", "text", "complaint"),
    [
        ("a.csv", "churn_event_id\n1\n", "a.csv has no column account_id"),
        ("a.csv", HEADER + '1,a,"never closed\n', "a.csv ends inside a quoted field"),
        ("_a.csv", HEADER, "_a.csv would not be read"),
        ("more/a.csv", HEADER, "more would not be read"),
    ],
)
def test_rejects_invalid_part_files(spark, tmp_path, name, text, complaint):
    with pytest.raises(ValueError, match=complaint):
        scan_parts(spark, tmp_path, {name: text, "b.csv": HEADER + '2,a,5" disk\n'})


def test_find_csv_returns_first_matching_file(spark, tmp_path):
    for name in ("churn.csv", "CRM_Churn.csv", "A_churn.CSV", "Accounts.csv"):
        (tmp_path / name).touch()
    assert find_csv(spark, str(tmp_path), "churn") == f"{tmp_path}/CRM_Churn.csv"
    with pytest.raises(FileNotFoundError, match="'ticket'"):
        find_csv(spark, str(tmp_path), "ticket")
