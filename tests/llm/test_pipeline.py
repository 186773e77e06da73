"""End-to-end test of the five pipeline stages. The toxic word and the password are synthetic."""

import pytest

import corpus_pipeline
from subtide.operators import lookups
from tests.helpers import collect_tuples
from tests.llm.corpora import assert_keeps_columns, documents, generate_text

QUESTION = "which of these four rivers is the longest one in all of Europe"
CLEAN_DOCS = [(n, generate_text(n, 50), "en", "web") for n in range(100)]
TOXIC_DOCS = [
    (n, f"{generate_text(n, 30)} grobnak {generate_text(-n, 20)}", "en", "web")
    for n in range(100, 150)
]
OTHER_DOCS = [
    (200, f"{CLEAN_DOCS[0][1]} again", "en", "web"),
    (201, f"{generate_text(201, 50)} {QUESTION}", "en", "web"),
    (202, f"{generate_text(202, 50)} password=correct-horse-battery", None, "web"),
    (203, generate_text(203, 30_000), "en", "web"),
    (204, None, None, None),
    (205, "", "en", "web"),
    (None, generate_text(206, 50), "en", "web"),
    CLEAN_DOCS[1],
]


@pytest.mark.parametrize("case", ["odd rows", "as if large", "no rows"])
def test_pipeline_applies_all_stages(spark, tmp_path, monkeypatch, case):
    rows = [] if case == "no rows" else CLEAN_DOCS + TOXIC_DOCS + OTHER_DOCS
    if case == "as if large":
        monkeypatch.setattr(lookups, "MAX_BROADCAST_FILE_BYTES", -1)
        spark = spark.newSession()
        spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    docs = documents(spark, rows)
    labels = [(row[0], 1, int(row in TOXIC_DOCS)) for row in CLEAN_DOCS + TOXIC_DOCS]
    tables = {
        "documents": docs,
        "labels": spark.createDataFrame(
            labels, "doc_id bigint, quality int, toxic int"
        ),
        "benchmark": spark.createDataFrame(
            [(0, QUESTION)], "item_id bigint, text string"
        ),
    }
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")

    result = corpus_pipeline.run_pipeline(spark, str(tmp_path))
    assert_keeps_columns(result, docs)
    # All words come from a single source, so the data mixture includes each remaining document once.
    expected = [row[:2] for row in (*CLEAN_DOCS, OTHER_DOCS[3], OTHER_DOCS[6])]
    expected.append((202, f"{generate_text(202, 50)} password=[REDACTED]"))
    actual = collect_tuples(result, "doc_id", "text")
    assert sorted(actual, key=str) == (sorted(expected, key=str) if rows else [])
