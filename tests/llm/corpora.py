"""Helpers for small synthetic corpora and the edge cases that every operator must handle."""

import random
import re

import duckdb
import pyarrow.parquet as pq
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.functions import lit

from tests.helpers import assert_same_rows, collect_tuples

DOCUMENTS_SCHEMA = (
    "doc_id bigint, text string, lang string, source string, n_chars bigint"
)

# Column names that the operators use internally.
CONFLICTING_COLUMNS = """a b block component copies end hit items key n_hit redacted rest row_hash rows score
    size spans start target text_hash threshold tokens weight words""".split()


def generate_words(seed: int, num_words: int) -> list[str]:
    rng = random.Random(seed)
    return [f"w{rng.randrange(3000)}" for _ in range(num_words)]


def generate_text(seed: int, num_words: int) -> str:
    return " ".join(generate_words(seed, num_words))


def split_words(text: str | None) -> list[str]:
    return re.findall(r"[^\x20\x09-\x0D]+", text or "")


def ascii_lower(text: str | None) -> str:
    return (text or "").encode().lower().decode()


def documents(
    spark: SparkSession, rows, add_conflicting_columns: bool = True
) -> DataFrame:
    """Build a multi-partition DataFrame from (doc_id, text) or (doc_id, text, lang, source) rows."""
    full_rows = [
        (*(*row, "en", "web")[:4], None if row[1] is None else len(row[1]))
        for row in rows
    ]
    df = spark.createDataFrame(full_rows, DOCUMENTS_SCHEMA).coalesce(3)
    return with_conflicting_columns(df) if add_conflicting_columns else df


def with_conflicting_columns(df: DataFrame) -> DataFrame:
    return df.withColumns(
        {name: lit("own") for name in [*CONFLICTING_COLUMNS, "odd.name"]}
    )


def assert_keeps_columns(result: DataFrame, input_df: DataFrame) -> None:
    assert result.dtypes[: len(input_df.columns)] == input_df.dtypes
    assert set(collect_tuples(result, *CONFLICTING_COLUMNS)) <= {
        ("own",) * len(CONFLICTING_COLUMNS)
    }


def read_sample_rows(data_dir: str, table_name: str) -> list[dict]:
    return pq.read_table(f"{data_dir}/{table_name}.parquet").to_pylist()


def assert_matches_sql(result: DataFrame, data_dir: str, sql: str) -> None:
    with duckdb.connect() as connection:
        for name in ("documents", "benchmark"):
            connection.execute(
                f"CREATE VIEW {name} AS FROM '{data_dir}/{name}.parquet'"
            )
        expected = connection.execute(sql)
        assert result.columns == [column[0] for column in expected.description]
        assert_same_rows(collect_tuples(result), expected.fetchall())
