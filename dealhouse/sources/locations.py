"""File system operations that the DataFrame API does not provide."""

import re
from functools import lru_cache
from types import SimpleNamespace

from pyarrow.fs import FileSystem
from pyspark import SparkContext
from pyspark.sql import SparkSession

# By default, file streams skip files over a week older than the newest, and moved files keep their modification time.
NO_AGE_LIMIT = {"maxFileAge": "36500d"}


class Location:
    """A path on any Hadoop-compatible file system available to the session."""

    def __init__(self, spark: SparkSession, path: str):
        self._java = _java(spark.sparkContext)
        self._path = self._java.path(path)
        self._files = self._path.getFileSystem(self._java.configuration)

    def exists(self) -> bool:
        """Return whether a file or directory exists at this path."""
        return self._files.exists(self._path)

    def qualified(self) -> str:
        """Return the fully qualified path, including its scheme, as it appears in a file scan's ``path`` column."""
        return self._files.makeQualified(self._path).toString()

    def uri(self) -> str:
        """Return the fully qualified path as a percent-encoded URI."""
        return self._files.makeQualified(self._path).toUri().toASCIIString()

    def children(self) -> list[str]:
        """Return the entry names in this directory, or an empty list if it does not exist."""
        if not self.exists():
            return []
        paths = self._java.as_texts(
            self._java.paths_of(self._files.listStatus(self._path))
        )
        return [path.rpartition("/")[2] for path in paths]

    def make_folder(self) -> None:
        """Create this directory and its parents if they do not exist."""
        self._files.mkdirs(self._path)

    def rename(self, target: "Location") -> None:
        """Move this directory to ``target``, which must not already exist."""
        if target.exists() or not self._files.rename(self._path, target._path):
            raise OSError(
                f"Could not publish {target.qualified()}; is another job writing this table?"
            )


def arrow_file_system(uri: str) -> tuple[FileSystem, str]:
    """Resolve a ``Location.uri`` to a PyArrow file system and path for use in Python tasks."""
    return FileSystem.from_uri(re.sub(r"\As3a:", "s3:", uri))


@lru_cache(maxsize=1)
def _java(sc: SparkContext) -> SimpleNamespace:
    hadoop_fs = sc._jvm.org.apache.hadoop.fs
    wrap_array = sc._jvm.scala.Predef.genericWrapArray
    return SimpleNamespace(
        configuration=sc._jsc.hadoopConfiguration(),
        path=hadoop_fs.Path,
        paths_of=hadoop_fs.FileUtil.stat2Paths,
        as_texts=lambda array: wrap_array(array).mkString("\n").splitlines(),
    )
