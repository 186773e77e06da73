"""Test id bitmaps against Python sets."""

import pytest

from subtide.llm.id_sets import drop_listed, keep_listed, flag_listed_ids, narrow_to
from tests.helpers import assert_same_rows, collect_tuples
from tests.llm.corpora import assert_keeps_columns, with_conflicting_columns

IDS = [None, -(2**63), 2**63 - 1, 63, *range(-130, 130)]
MEMBER_IDS = [None, -(2**63), -65, -64, -1, 0, 0, 31, 32, 63, 64, 127, 10**12]


@pytest.mark.parametrize("kind", ["bigint", "string"])
def test_flags_and_filters_exactly_the_listed_ids(spark, kind):
    def make_id_df(ids: list):
        df = spark.createDataFrame([(n,) for n in ids], "listed bigint").coalesce(2)
        return df.selectExpr(f"CAST(listed AS {kind}) AS doc_id", "listed", "0 AS slot")

    docs = with_conflicting_columns(make_id_df(IDS))
    members_df = make_id_df(MEMBER_IDS)
    members = set(MEMBER_IDS) - {None}
    flagged = flag_listed_ids(docs, members_df, "chosen")
    assert_keeps_columns(flagged, docs)
    assert_same_rows(
        collect_tuples(flagged, "listed", "chosen"), [(n, n in members) for n in IDS]
    )
    expected_by_filter = {
        keep_listed: members,
        drop_listed: set(IDS) - members,
        narrow_to: set(MEMBER_IDS),
    }
    for filter_fn, expected_ids in expected_by_filter.items():
        filtered = filter_fn(docs, members_df)
        assert filtered.columns == docs.columns
        assert_same_rows(
            collect_tuples(filtered, "listed"), [(n,) for n in IDS if n in expected_ids]
        )


def test_empty_id_set_drops_no_rows(spark):
    docs = spark.range(5).toDF("doc_id")
    assert drop_listed(docs, docs.limit(0)).count() == 5
