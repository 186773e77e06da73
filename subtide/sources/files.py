"""File system operations that Spark's readers and writers do not provide."""

import re
import uuid

from pyspark.sql import SparkSession


def escape_glob(path: str) -> str:
    """Escape glob metacharacters so that Spark's readers treat the path literally."""
    return re.sub(r"([\\*?\[\]{}])", r"\\\1", str(path))


class Folder:
    """A folder on any Hadoop-compatible file system."""

    def __init__(self, spark: SparkSession, path: str):
        self.path = path
        self._hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
        self._jvm = spark._jvm
        self._root = self._hadoop_path(str(path))
        self._system = self._root.getFileSystem(spark._jsc.hadoopConfiguration())

    @property
    def uri(self) -> str:
        """The fully qualified URI of the folder."""
        return self._system.makeQualified(self._root).toString()

    def exists(self) -> bool:
        """Return whether the path exists and is a directory."""
        return self._system.isDirectory(self._root)

    def has(self, name: str) -> bool:
        """Return whether a file or folder exists at a relative path."""
        return self._system.exists(self._entry(name))

    def names(self, subfolder: str = "") -> list[str]:
        """List the folder's or a subfolder's entries in code point order; empty if it is missing."""
        folder = self._entry(subfolder) if subfolder else self._root
        if not self._system.isDirectory(folder):
            return []
        return sorted(
            status.getPath().getName() for status in self._system.listStatus(folder)
        )

    def move(self, name: str, new_name: str) -> None:
        """Rename an entry. Fails if the target already exists."""
        target = self._entry(new_name)
        self._system.mkdirs(target.getParent())
        if self.has(new_name) or not self._system.rename(self._entry(name), target):
            raise OSError(f"Could not rename {name} to {new_name} in {self.path}.")

    def add_copy(self, source_path: str, name: str) -> str:
        """Copy a file into the folder and return its new path. Fails if ``name`` already exists."""
        source = self._hadoop_path(source_path)
        hadoop_conf = self._system.getConf()
        source_fs = source.getFileSystem(hadoop_conf)
        file_util = getattr(self._jvm, "org.apache.hadoop.fs.FileUtil")
        file_util.copy(
            source_fs,
            source,
            self._system,
            self._entry(name),
            False,
            False,
            hadoop_conf,
        )
        return f"{self.path}/{name}"

    def add_marker(self, name: str) -> None:
        """Create an empty marker file. Fails if it already exists."""
        self._system.create(self._entry(name), False).close()

    def remove(self, name: str) -> None:
        """Recursively delete an entry that the caller created in this run."""
        self._system.delete(self._entry(name), True)

    def add_transient(self, prefix: str) -> str:
        """Create a uniquely named subfolder that is deleted when the application exits."""
        name = f"{prefix}-{uuid.uuid4().hex}"
        self._system.mkdirs(self._entry(name))
        self._system.deleteOnExit(self._entry(name))
        return f"{self.uri}/{name}"

    def _entry(self, name: str):
        return self._hadoop_path(self._root, name)


def find_hidden_files(spark: SparkSession, folder: str, suffix: str) -> list[str]:
    """Recursively find files with ``suffix`` that Spark skips for a leading dot or underscore.

    Hidden folders are not traversed. The search makes two glob calls per directory level.
    """
    hadoop_path = getattr(spark._jvm, "org.apache.hadoop.fs.Path")
    fs = hadoop_path(folder).getFileSystem(spark._jsc.hadoopConfiguration())
    hidden_paths, level_glob = [], escape_glob(folder)
    while len(fs.globStatus(hadoop_path(f"{level_glob}/*")) or ()):
        matches = fs.globStatus(hadoop_path(f"{level_glob}/[_.]*{suffix}"))
        hidden_paths += [
            match.getPath().toString() for match in matches if match.isFile()
        ]
        level_glob += "/[^_.]*"
    return hidden_paths
