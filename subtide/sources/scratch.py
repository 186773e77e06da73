"""Store intermediate results in the cluster's shared folder so that they survive executor loss."""

import logging
import tempfile
import uuid
from collections.abc import Iterator, Sequence
from contextlib import contextmanager
from pathlib import Path

from pyspark.sql import DataFrame, SparkSession

from subtide.sources.files import Folder, escape_glob

log = logging.getLogger(__name__)

SHARED_FOLDER_SETTING = "spark.checkpoint.dir"
_OWN_CHECKPOINTS = "checkpoints"


def get_shared_folder(spark: SparkSession) -> str:
    """Return the session's configured checkpoint folder.

    In local mode it defaults to the system temporary folder. On a cluster that folder is not
    shared between executors, so the setting is required.
    """
    sc = spark.sparkContext
    configured_dir = (
        spark.conf.get(SHARED_FOLDER_SETTING, None) or sc.getCheckpointDir()
    )
    if configured_dir:
        # The folder that ``checkpoint`` sets is temporary, so use its persistent parent.
        return configured_dir.partition(f"/subtide-{_OWN_CHECKPOINTS}-")[0]
    if sc.master.partition("[")[0] != "local":
        raise RuntimeError(
            f"Set {SHARED_FOLDER_SETTING} to a folder that all executors share."
        )
    return f"file:{Path(tempfile.gettempdir()).as_posix()}"


def create_scratch_folder(spark: SparkSession, purpose: str) -> str:
    """Create an empty folder under the shared folder. It is deleted when the application exits."""
    return Folder(spark, get_shared_folder(spark)).add_transient(f"subtide-{purpose}")


def resolve_output_folder(spark: SparkSession, output: str | None, job: str) -> str:
    """Return ``output`` if set, or log and return a new persistent path in the shared folder."""
    if output:
        return output
    output = f"{get_shared_folder(spark)}/subtide-output/{job}-{uuid.uuid4().hex}"
    log.warning("No output folder was given; writing to %s.", output)
    return output


def materialize(
    rows: DataFrame, purpose: str, partition_by: Sequence[str] = ()
) -> DataFrame:
    """Compute ``rows`` once, write the result to a scratch table and return that table.

    Later steps benefit from column pruning, and Spark plans joins from the table's actual size.
    """
    return store(
        rows, f"{create_scratch_folder(rows.sparkSession, purpose)}/rows", partition_by
    )


def store(rows: DataFrame, path: str, partition_by: Sequence[str] = ()) -> DataFrame:
    """Write ``rows`` to a new Parquet folder and read them back."""
    rows.write.parquet(path, partitionBy=list(partition_by) or None)
    return rows.sparkSession.read.schema(rows.schema).parquet(escape_glob(path))


class Workspace:
    """A context manager for scratch tables that are deleted when the ``with`` block exits."""

    def __init__(self, spark: SparkSession, purpose: str):
        self._spark = spark
        self._folder = Folder(spark, create_scratch_folder(spark, purpose))
        self._latest: dict[str, str] = {}

    def store(self, rows: DataFrame, name: str) -> DataFrame:
        """Materialize ``rows`` as a scratch table, replacing any earlier one of the same name."""
        entry = f"{name}-{uuid.uuid4().hex}"
        stored_df = store(rows, f"{self._folder.path}/{entry}")
        if name in self._latest:
            self._folder.remove(self._latest[name])
        self._latest[name] = entry
        return stored_df

    def __enter__(self) -> "Workspace":
        return self

    def __exit__(self, *exc_info) -> None:
        for entry in self._latest.values():
            self._folder.remove(entry)


def release_shuffles(spark: SparkSession) -> None:
    """Trigger a JVM GC so that Spark frees unused shuffle files now, not up to 30 minutes later."""
    spark._jvm.System.gc()


def checkpoint(rows: DataFrame) -> DataFrame:
    """Checkpoint ``rows``. Unlike ``materialize``, this keeps partitions and their row order."""
    spark = rows.sparkSession
    if spark.sparkContext.getCheckpointDir() is None:
        spark.sparkContext.setCheckpointDir(
            create_scratch_folder(spark, _OWN_CHECKPOINTS)
        )
    return rows.checkpoint()


@contextmanager
def cached(rows: DataFrame) -> Iterator[DataFrame]:
    """Eagerly cache ``rows`` for the duration of the block. Lost partitions are recomputed."""
    try:
        rows.persist().count()
        yield rows
    finally:
        rows.unpersist()
