"""Read tables from a folder that contains one ``<table>.parquet`` file or directory per table.

A directory named just ``<table>``, as written by the jobs, is also supported.
"""

from collections.abc import Iterable, Iterator, Mapping

from pyspark.sql import DataFrame, SparkSession

from subtide.schemas import ALL_TABLES, EXPORT_TABLES, Tables, TableSpec
from subtide.sources.files import Folder, escape_glob


class _LazyTables(Mapping[str, DataFrame]):
    """A mapping that defers loading each table, and listing its files, until first access."""

    def __init__(
        self, spark: SparkSession, data_dir: str, specs: Mapping[str, TableSpec]
    ):
        self._spark = spark
        self._folder = Folder(spark, data_dir)
        self._specs = specs
        self._opened: dict[str, DataFrame] = {}

    def __getitem__(self, name: str) -> DataFrame:
        if name not in self._opened:
            spec = self._specs[name]
            entry = f"{spec.name}.parquet"
            if not self._folder.has(entry) and self._folder.has(spec.name):
                entry = spec.name
            path = escape_glob(f"{self._folder.path}/{entry}")
            # Spark appends partition columns even when the schema is explicit.
            df = self._spark.read.schema(spec.ddl).parquet(path)
            self._opened[name] = df.selectExpr(*spec.columns)
        return self._opened[name]

    def __contains__(self, name: object) -> bool:
        return name in self._specs

    def __iter__(self) -> Iterator[str]:
        return iter(self._specs)

    def __len__(self) -> int:
        return len(self._specs)


def read_tables(
    spark: SparkSession, data_dir: str, specs: Iterable[TableSpec] = ALL_TABLES
) -> Tables:
    """Lazily read the typed tables in a folder using their declared schemas."""
    return _LazyTables(spark, data_dir, {spec.name: spec for spec in specs})


def read_raw_tables(spark: SparkSession, data_dir: str) -> Tables:
    """Lazily read the export's string-typed ``raw_<table>`` tables, keyed by target table name."""
    return _LazyTables(spark, data_dir, {spec.name: spec.raw for spec in EXPORT_TABLES})


def stream_table(
    spark: SparkSession,
    data_dir: str,
    spec: TableSpec,
    files_per_batch: int | None = None,
) -> DataFrame:
    """Stream a table's existing and newly added files, oldest first."""
    reader = spark.readStream.schema(spec.ddl)
    if files_per_batch:
        reader = reader.option("maxFilesPerTrigger", files_per_batch)
    table_folder = Folder(spark, f"{data_dir}/{spec.name}.parquet")
    if table_folder.exists():
        reader = reader.option("basePath", table_folder.path)
    elif f"{spec.name}.parquet" not in Folder(spark, data_dir).names():
        raise FileNotFoundError(f"{table_folder.path} does not exist.")
    # The streaming file source rejects a path to a single file, but accepts a glob that matches it.
    pattern = f"{escape_glob(data_dir)}/{{{spec.name}.parquet}}"
    return reader.parquet(pattern).selectExpr(*spec.columns)
