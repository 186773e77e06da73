"""Write results to fixed paths that any reader can use, and replace them safely.

Overwriting a folder deletes the old rows before the new ones exist, so a job that fails halfway
loses both. Instead, every update is written to a hidden staging folder first::

    output/accounts/                 the published table
    output/_staging-<time>/          an update that is being written
    output/_switching-<time>/        a committed update that is being moved into place
    output/_history/<time>/old/      the data that an update replaced

Renaming the staging folder commits an update. A few more renames publish it, and if they are
interrupted, the next writer completes them first. An output supports one writing job at a time.
Data from earlier runs is never deleted here; a retention policy may clear ``_history`` at any time.
"""

import threading
import uuid
from collections.abc import Iterator
from contextlib import contextmanager
from datetime import UTC, datetime

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from subtide.operators.lookups import materialize_lookup
from subtide.sources.files import Folder, escape_glob

_STAGING = "_staging-"
_SWITCHING = "_switching-"
_HISTORY = "_history"
_COMMIT_LOCK = threading.Lock()


def create_empty_df(spark: SparkSession, schema: StructType | str) -> DataFrame:
    """Create an empty DataFrame. The limit lets the optimizer prune it instead of scanning it."""
    return spark.createDataFrame([], schema).limit(0)


def read_output(spark: SparkSession, path: str, schema: StructType | str) -> DataFrame:
    """Read a Parquet table (empty if never written). The result is valid until the next update."""
    if not Folder(spark, path).exists():
        return create_empty_df(spark, schema)
    return spark.read.schema(schema).parquet(escape_glob(path))


class AtomicUpdate:
    """A set of changes to the entries of an ``Output`` that is committed atomically."""

    def __init__(self, spark: SparkSession, output: str, staging_path: str):
        self._spark = spark
        self._output = output
        self._staging = Folder(spark, staging_path)

    def folder(self, name: str) -> str:
        """Return the staging path for a new folder that replaces the entry ``name`` on commit."""
        return f"{self._staging.path}/new/{name}"

    def replace(self, name: str, df: DataFrame) -> None:
        """Overwrite the table with ``df``, which may be derived from the table itself."""
        df.write.parquet(self.folder(name))

    def append(self, name: str, df: DataFrame) -> None:
        """Append rows to a table as new files."""
        df.write.parquet(f"{self._staging.path}/added/{name}")

    def upsert(
        self, name: str, df: DataFrame, key: str, keys: DataFrame | None = None
    ) -> None:
        """Upsert ``df`` on ``key``. If ``keys`` is given, replace the rows matching it instead.

        Only files that contain a matching row are rewritten. ``df`` may be evaluated twice.
        """
        table_path = f"{self._output}/{name}"
        if Folder(self._spark, table_path).exists():
            replaced_keys_df = keys or materialize_lookup(
                df.select(key).distinct(), "replaced-keys"
            )
            existing_df = read_output(self._spark, table_path, df.schema)
            key_files_df = existing_df.select(key, "_metadata.file_name")
            matched_files_df = (
                key_files_df.join(replaced_keys_df, key, "left_semi")
                .select("file_name")
                .distinct()
            )
            if files := [row.file_name for row in matched_files_df.collect()]:
                paths = (escape_glob(f"{table_path}/{file}") for file in files)
                rewrite_df = self._spark.read.schema(df.schema).parquet(*paths)
                df = df.unionByName(rewrite_df.join(replaced_keys_df, key, "left_anti"))
            for file in files:
                self._staging.add_marker(f"retired/{name}/{file}")
        self.append(name, df)


class Output:
    """A writer's handle to a folder whose entries change only through atomic updates."""

    def __init__(self, spark: SparkSession, path: str):
        self._spark = spark
        self._folder = Folder(spark, path)
        self._written: set[str] = set()
        self._own_history: list[str] = []
        with _COMMIT_LOCK:
            for name in self._folder.names():
                if name.startswith(_SWITCHING):
                    self._switch(name)
                    self._folder.move(
                        name, f"{_HISTORY}/{name.removeprefix(_SWITCHING)}"
                    )

    @contextmanager
    def update(self) -> Iterator[AtomicUpdate]:
        """Yield an ``AtomicUpdate`` that is committed on success and rolled back on failure."""
        update_id = f"{datetime.now(UTC):%Y%m%dT%H%M%S%f}-{uuid.uuid4().hex[:8]}"
        staging_dir = _STAGING + update_id
        switching_dir = _SWITCHING + update_id
        history_dir = f"{_HISTORY}/{update_id}"
        self._folder.add_marker(f"{staging_dir}/_STARTED")
        try:
            yield AtomicUpdate(
                self._spark, self._folder.path, f"{self._folder.path}/{staging_dir}"
            )
        except BaseException:
            self._folder.remove(staging_dir)
            raise
        with _COMMIT_LOCK:
            self._folder.move(staging_dir, switching_dir)
            published, archived = self._switch(switching_dir)
            if archived:
                self._folder.move(switching_dir, history_dir)
                self._own_history += [history_dir] if archived <= self._written else []
            else:
                self._folder.remove(switching_dir)
            self._written = self._written - archived | published

    def prune(self, keep: int = 2) -> None:
        """Delete history that holds only this instance's writes, except the last ``keep`` versions.

        Long-running streams need this to keep their history bounded.
        """
        while len(self._own_history) > keep:
            self._folder.remove(self._own_history.pop(0))

    def _switch(self, update_dir: str) -> tuple[set[str], set[str]]:
        """Apply a committed update's pending moves. Return the published and archived entries."""
        folder = self._folder

        def list_staged_files(change_type: str) -> list[str]:
            tables = folder.names(f"{update_dir}/{change_type}")
            return [
                f"{table}/{file}"
                for table in tables
                for file in folder.names(f"{update_dir}/{change_type}/{table}")
            ]

        pending = {name: "new" for name in folder.names(f"{update_dir}/new")}
        pending |= {
            file: "added" for file in list_staged_files("added") if "/_" not in file
        }
        archived = set()
        for entry in [*list_staged_files("retired"), *pending]:
            if folder.has(entry):
                folder.move(entry, f"{update_dir}/old/{entry}")
                archived.add(entry)
            if entry in pending:
                folder.move(f"{update_dir}/{pending[entry]}/{entry}", entry)
        return set(pending), archived


@contextmanager
def replacement(spark: SparkSession, output: str, name: str) -> Iterator[str]:
    """Yield a staging path that replaces ``output/name`` if the block succeeds."""
    with Output(spark, output).update() as update:
        yield update.folder(name)
