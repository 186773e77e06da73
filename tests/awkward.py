"""Generate a small dataset of edge cases that the schemas allow but clean data lacks.

All data is synthetic, including the corrupted export. Values are drawn from short lists, so ties,
month ends and exact halves are common. A fifth of the values are null, some rows have orphaned
foreign keys, and keys are skewed: one account and one subscription own a third of the child rows.
"""

import random
from pathlib import Path

from subtide.schemas import ALL_TABLES, EXPORT_TABLES, TableSpec
from tests.helpers import write_tables

ROW_COUNTS = {
    "accounts": 203,
    "subscriptions": 400,
    "feature_usage": 2500,
    "support_tickets": 500,
    "churn_events": 150,
    "product_events": 4000,
}

# The last two values sort in opposite orders by code point and in UTF-16.
WORDS = ["Pro", "pro", "", " Pro", 'a,"b"\nc', "\uff21", "\U0001f600"]
DAYS = [
    "2018-11-04",
    "2023-01-31",
    "2023-02-28",
    "2023-03-01",
    "2024-01-31",
    "2024-02-29",
    "2024-03-14",
    "2025-07-15",
    "2025-11-30",
    "2025-12-01",
    "2025-12-15",
    "2026-03-31",
]
VALUES = {
    "date": DAYS,
    "timestamp_ntz": [
        f"{day} {time}" for day in DAYS for time in ("00:00:00", "00:00:01")
    ],
    "int": [-3, 0, 0, 1, 2, 40, 500, 2_147_483_647],
    "decimal(12,2)": ["-10.50", "0.00", "0.50", "99.99", "100.00", "9999999999.99"],
    "decimal(10,2)": ["-1.00", "0.05", "0.25", "1.00", "12.35"],
    "decimal(3,1)": ["0.0", "1.0", "2.9", "3.0", "4.0", "5.0", "10.0"],
}

DIRTY_FLAGS = ["TRUE", "no", "Y", "0", "1.0", "0.0", "t", "2", "1.00", "NULL"]
DIRTY_NUMBERS = [
    *(
        "3",
        "+7",
        "5.0",
        "2.5",
        "-2.5",
        "-0.001",
        "-0",
        "0.96",
        "5.04",
        "1.005",
        "1e2",
        "25E-1",
    ),
    *("99999999999", "-1e15", "1,250", "$9", "12d", "inf", "NAN", "-"),
]
DIRTY_TIMES = [
    *DAYS,
    *(
        "2024-03-14T10:00:00",
        "2024-03-14 09:59:59",
        "2024-03-14 24:00:00",
        "2024-03-14 10:00",
    ),
    *("2024-02-30", "2024-3-4", "03/04/2024", "45321", "pending"),
]
DIRTY_WORDS = [
    "self-serve",
    "b2b RETAIL",
    "éNERGIE",
    "o'neil  & co",
    "NA",
    "two\nlines",
]
NULL_MARKERS = [None, "", "nan", "NaN", "None"]
PADDING = ["", "", "", " ", "\t", "\xa0", "\u3000", "\n"]


def write_edge_case_tables(output_dir: Path, seed: int = 7) -> str:
    rng = random.Random(seed)
    typed_tables = {spec.name: _generate_typed_rows(spec, rng) for spec in ALL_TABLES}
    raw_tables = {
        spec.raw.name: _generate_raw_rows(spec, typed_tables[spec.name], rng)
        for spec in EXPORT_TABLES
    }
    return write_tables(output_dir, **typed_tables, **raw_tables)


def _random_parent_id(spec: TableSpec, rng: random.Random) -> int:
    return (
        1 if rng.random() < 1 / 3 else rng.randint(1, ROW_COUNTS[spec.parent.name] + 20)
    )


def _generate_typed_rows(spec: TableSpec, rng: random.Random) -> list[dict]:
    def generate_value(name: str, data_type: str):
        if name in spec.id_columns:
            return _random_parent_id(spec, rng)
        if rng.random() < 0.2:
            return None
        if name in spec.flags:
            return rng.choice([0, 0, 1])
        if name in ("feature_name", "reason_code"):
            return rng.choice(WORDS) + rng.choice(["", "_export"])
        return rng.choice(VALUES.get(data_type, WORDS))

    non_key_columns = list(spec.columns.items())[1:]
    return [
        {
            spec.key: row_id,
            **{
                name: generate_value(name, data_type)
                for name, data_type in non_key_columns
            },
        }
        for row_id in range(1, ROW_COUNTS[spec.name] + 1)
    ]


def _generate_raw_rows(
    spec: TableSpec, typed_rows: list[dict], rng: random.Random
) -> list[dict]:
    def generate_raw_value(name: str):
        if rng.random() < 0.08:
            return rng.choice(NULL_MARKERS)
        if name == spec.key:
            return rng.randint(1, len(typed_rows) + 30)
        if name in spec.id_columns:
            return _random_parent_id(spec, rng)
        if name in spec.flags:
            return rng.choice(DIRTY_FLAGS)
        if name in spec.numbers:
            return rng.choice(DIRTY_NUMBERS)
        return rng.choice(DIRTY_TIMES if name in spec.times else DIRTY_WORDS)

    def add_padding(value) -> str | None:
        return (
            None
            if value is None
            else f"{rng.choice(PADDING)}{value}{rng.choice(PADDING)}"
        )

    generated_rows = [
        {name: generate_raw_value(name) for name in spec.columns} for _ in typed_rows
    ]
    dirty_rows = (
        generated_rows
        + rng.choices(generated_rows, k=40)
        + [{name: name for name in spec.columns}] * 3
    )
    rng.shuffle(dirty_rows)
    records = [
        {
            "line_no": 3 * index,
            **{name: add_padding(value) for name, value in record.items()},
        }
        for index, record in enumerate(typed_rows[:40] + dirty_rows)
    ]
    rng.shuffle(records)
    return records
