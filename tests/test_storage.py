"""Tests for fixed-path output tables and the shared scratch directory."""

import itertools
from pathlib import Path
from types import SimpleNamespace

import pyarrow.parquet as pq
import pytest

from subtide.sources.files import Folder
from subtide.sources.outputs import Output, read_output
from subtide.sources.scratch import (
    Workspace,
    checkpoint,
    materialize,
    get_shared_folder,
)


def rows(spark, **values: int):
    values_sql = ", ".join(f"('{key}', {value})" for key, value in values.items())
    return spark.sql(f"VALUES {values_sql} AS rows(key, value)").coalesce(1)


def read_table_rows(table_path: Path) -> list[tuple]:
    """Return the table's sorted rows as seen by an external Parquet reader."""
    return sorted(tuple(row.values()) for row in pq.read_table(table_path).to_pylist())


def test_failed_update_preserves_existing_rows_and_cleans_up(spark, tmp_path):
    output = Output(spark, str(tmp_path))
    with output.update() as update:
        update.replace("table", rows(spark, a=1))
    with pytest.raises(Exception, match="stopped"), output.update() as update:
        update.replace("table", rows(spark, b=2))
        update.replace(
            "other", rows(spark, b=2).selectExpr("int(raise_error('stopped')) AS value")
        )
    assert [path.name for path in tmp_path.iterdir()] == ["table"]
    with output.update() as update:
        update.replace(
            "table", spark.read.parquet(f"{tmp_path}/table").union(rows(spark, c=3))
        )
    assert read_table_rows(tmp_path / "table") == [("a", 1), ("c", 3)]


def test_upsert_rewrites_only_files_with_matching_keys(spark, tmp_path):
    output_dir = tmp_path / "an [output]"
    file_snapshots = []
    for changes in ({"a": 1, "b": 1}, {"c": 2, "d": 2}, {"c": 3, "e": 3}):
        with Output(spark, str(output_dir)).update() as update:
            update.upsert("table", rows(spark, **changes), "key")
        file_snapshots.append({path.name for path in (output_dir / "table").iterdir()})
    assert read_table_rows(output_dir / "table") == [
        ("a", 1),
        ("b", 1),
        ("c", 3),
        ("d", 2),
        ("e", 3),
    ]
    assert file_snapshots[1] & file_snapshots[2] == file_snapshots[0]


@pytest.mark.parametrize("renames", range(6))
def test_update_interrupted_between_renames_recovers_atomically(
    spark, tmp_path, monkeypatch, renames
):
    def write_outputs(value: int) -> None:
        with Output(spark, str(tmp_path)).update() as update:
            update.replace("replaced", rows(spark, a=value))
            update.upsert("upserted", rows(spark, a=value), "key")

    def move_or_interrupt(folder: Folder, *names: str) -> None:
        if next(move_counter) == renames:
            raise InterruptedError
        original_move(folder, *names)

    write_outputs(1)
    original_move = Folder.move
    move_counter = itertools.count()
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(Folder, "move", move_or_interrupt)
        write_outputs(2)
    Output(spark, str(tmp_path))
    expected = [("a", 2 if renames else 1)]
    assert (
        read_table_rows(tmp_path / "replaced")
        == read_table_rows(tmp_path / "upserted")
        == expected
    )


def test_read_output_is_empty_for_missing_table(spark, tmp_path):
    assert read_output(spark, f"{tmp_path}/table", "key string").isEmpty()


def test_prune_preserves_history_from_other_runs(spark, tmp_path):
    previous_run = Output(spark, str(tmp_path))
    current_run = Output(spark, str(tmp_path))
    for value, output in enumerate(
        [previous_run, current_run, current_run, current_run]
    ):
        with output.update() as update:
            update.replace("table", rows(spark, a=value))
    current_run.prune(keep=1)
    history = sorted(tmp_path.glob("_history/*/old/table"))
    assert [read_table_rows(table_path) for table_path in history] == [
        [("a", 0)],
        [("a", 2)],
    ]


def test_workspace_keeps_only_latest_version_and_cleans_up_on_exit(spark):
    def input_file_exists(df) -> bool:
        return Path(df.inputFiles()[0].removeprefix("file:")).exists()

    with Workspace(spark, "test") as workspace:
        first_df = workspace.store(rows(spark, a=1), "step")
        second_df = workspace.store(first_df, "step")
        assert input_file_exists(second_df) and not input_file_exists(first_df)
    assert not input_file_exists(second_df)


def test_shared_folder_is_outside_transient_checkpoint_dir(
    spark, tmp_path, monkeypatch
):
    monkeypatch.setattr("tempfile.tempdir", str(tmp_path))
    checkpoint_dirs = [None]
    mock_context = SimpleNamespace(
        master="local",
        getCheckpointDir=lambda: checkpoint_dirs[-1],
        setCheckpointDir=checkpoint_dirs.append,
    )
    mock_session = SimpleNamespace(
        conf={}, sparkContext=mock_context, _jvm=spark._jvm, _jsc=spark._jsc
    )
    checkpoint(SimpleNamespace(sparkSession=mock_session, checkpoint=lambda: None))
    assert checkpoint_dirs[-1].startswith(f"file:{tmp_path}/")
    assert get_shared_folder(mock_session) == f"file:{tmp_path}"


def test_scratch_tables_use_configured_checkpoint_dir(spark):
    (file_path,) = materialize(rows(spark, a=1), "test").inputFiles()
    assert spark.conf.get("spark.checkpoint.dir") in file_path


def test_shared_folder_has_no_local_fallback_on_cluster():
    def make_mock_session(master: str) -> SimpleNamespace:
        mock_context = SimpleNamespace(master=master, getCheckpointDir=lambda: None)
        return SimpleNamespace(conf={}, sparkContext=mock_context)

    assert get_shared_folder(make_mock_session("local[4]")).startswith("file:")
    with pytest.raises(RuntimeError, match="spark.checkpoint.dir"):
        get_shared_folder(make_mock_session("yarn"))
