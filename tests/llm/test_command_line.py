"""Tests for running the corpus jobs from the command line."""

import pyarrow.parquet as pq

from subtide.llm.__main__ import main
from tests.llm.corpora import read_sample_rows


def test_job_writes_result_as_parquet(spark, sample_dir, tmp_path, monkeypatch):
    monkeypatch.setattr("subtide.llm.__main__.build_session", lambda: spark)
    main(["page_texts", sample_dir, str(tmp_path / "texts")])
    assert len(pq.read_table(tmp_path / "texts")) == len(
        read_sample_rows(sample_dir, "pages")
    )
