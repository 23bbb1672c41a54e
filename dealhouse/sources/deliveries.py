"""The landing directory where sales desks deliver their daily workbooks."""

import posixpath
import re
import uuid
from collections.abc import Iterator
from dataclasses import dataclass, replace
from datetime import date
from functools import partial
from itertools import chain, islice

import pyarrow as pa
from pyarrow.fs import FileSelector, FileType
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from dealhouse.functions.parsing import extract_date
from dealhouse.operators.sizing import spread
from dealhouse.session import limit_listing_tasks, materialize, new_folder
from dealhouse.sources.locations import NO_AGE_LIMIT, Location, arrow_file_system

_ENTRY_SCHEMA = "name string, size long"
_ENTRIES_PER_BATCH = 4096
# Directories down to this depth are repartitioned across tasks; deeper ones are listed by the task that finds them.
_REPARTITIONED_LEVELS = 2
_FILE_SCHEMA = "path string, modificationTime timestamp, length long, content binary"

_HIDDEN_PATH_PATTERN = r"(?:\A|/)[._]|\._COPYING_(?:/|\z)"
# Matches characters that would hide a file from Spark, allow path traversal or make a path invalid.
_UNSAFE_IN_PATH = re.compile(r"(?:\A|(?<=/))[._/]|/\Z|[%+:\\\x00-\x1f]")


@dataclass(frozen=True)
class DeliveryFolder:
    """Reads the files under ``path`` as ``(file_path, content)`` rows, with paths relative to that directory.

    If ``escaped`` is set, names on disk are percent-encoded and ``file_path`` holds the decoded path. Executors list
    the directory tree in parallel, unless a ``listing`` snapshot from ``as_it_is_now`` is provided.
    """

    spark: SparkSession
    path: str
    escaped: bool = False
    listing: DataFrame | None = None

    def as_it_is_now(self) -> "DeliveryFolder":
        """Snapshot the file listing for reuse across reads. Files that arrive later are not included."""
        return (
            self
            if self.listing is not None
            else replace(self, listing=materialize(self._list()))
        )

    def read(self, ingestion_date: date | None = None) -> DataFrame:
        """Read all files, or those named for ``ingestion_date``. Raise ``FileNotFoundError`` if that date has none."""
        if ingestion_date is None:
            return self.load(self._list())
        listing = self.as_it_is_now().listing.filter(
            extract_date("file_path") == ingestion_date
        )
        if listing.isEmpty():
            raise FileNotFoundError(
                f"No workbook named deals_{ingestion_date.isoformat()}.xlsx was delivered to {self.path}"
            )
        return self.load(listing)

    def stream(self, max_files_per_trigger: int | None = None) -> DataFrame:
        """Stream incoming files of any age, except those in ``overlooked``. Files must be moved in fully written."""
        limit_listing_tasks(self.spark)
        root = Location(self.spark, self.path)
        root.make_folder()
        reader = self.spark.readStream.format("binaryFile").schema(_FILE_SCHEMA)
        reader = reader.options(recursiveFileLookup=True, **NO_AGE_LIMIT)
        if max_files_per_trigger:
            reader = reader.option("maxFilesPerTrigger", max_files_per_trigger)
        name = F.substr("path", F.lit(len(root.qualified().rstrip("/")) + 2))
        return (
            reader.load(self.path)
            .select(self._file_path(name), "content")
            .filter(~name.rlike(_HIDDEN_PATH_PATTERN))
        )

    def overlooked(self) -> DataFrame:
        """List the files that Spark's file stream source skips: empty files and those with hidden paths."""
        return self._list().filter(
            (F.col("size") == 0) | F.col("name").rlike(_HIDDEN_PATH_PATTERN)
        )

    def load(self, listing: DataFrame) -> DataFrame:
        """Read the contents of the listed files in parallel across all cores."""
        files = spread(listing.select("name", "file_path"), "name")
        return files.mapInArrow(
            partial(_read_files, self._uri()), "file_path string, content binary"
        )

    def _list(self) -> DataFrame:
        if self.listing is not None:
            return self.listing
        if not Location(self.spark, self.path).exists():
            raise FileNotFoundError(f"There is no delivery folder {self.path}")
        entries = self.spark.range(0, 1, numPartitions=1).selectExpr(
            "'' AS name", "CAST(NULL AS LONG) AS size"
        )
        uri = self._uri()
        for _ in range(_REPARTITIONED_LEVELS):
            entries = spread(
                entries.mapInArrow(partial(_expand_folders, uri, False), _ENTRY_SCHEMA),
                "name",
            )
        files = entries.mapInArrow(partial(_expand_folders, uri, True), _ENTRY_SCHEMA)
        return files.select("name", "size", self._file_path(F.col("name")))

    def _file_path(self, name: Column) -> Column:
        return (F.url_decode(name) if self.escaped else name).alias("file_path")

    def _uri(self) -> str:
        return Location(self.spark, self.path).uri()


def new_delivery_folder(spark: SparkSession) -> DeliveryFolder:
    """Create an empty delivery folder under the cluster's shared directory for restoring archived files."""
    folder = DeliveryFolder(spark, new_folder(spark, "deliveries"), escaped=True)
    Location(spark, folder.path).make_folder()
    return folder


def restore_files(archive: DataFrame, folder: DeliveryFolder) -> DeliveryFolder:
    """Write archived ``(file_path, content)`` rows back to files on the executors and return the folder.

    Paths come from the data, so they are escaped to prevent path traversal.
    """
    if not folder.escaped:
        raise ValueError(
            "Archived files can only be restored into a folder with escaped names."
        )
    files = spread(archive.select("file_path", "content"), "file_path")
    write_partition = partial(_write_files, Location(folder.spark, folder.path).uri())
    files.mapInArrow(write_partition, "file_path string").write.format("noop").mode(
        "append"
    ).save()
    return folder


def _expand_folders(
    root_uri: str, recursive: bool, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Pass file entries through and replace each directory entry (null size) with its contents."""
    file_system, root = arrow_file_system(root_uri)

    def list_entries(directory: str) -> Iterator[tuple[str, int | None]]:
        for entry in file_system.get_file_info(
            FileSelector(posixpath.join(root, directory), allow_not_found=True)
        ):
            name = posixpath.join(directory, entry.base_name)
            is_dir = entry.type == FileType.Directory
            if is_dir and recursive:
                yield from list_entries(name)
            elif is_dir or entry.is_file:
                yield name, entry.size

    for batch in batches:
        yield batch.filter(batch["size"].is_valid())
        entries = chain.from_iterable(
            map(list_entries, batch["name"].filter(batch["size"].is_null()).to_pylist())
        )
        while chunk := list(islice(entries, _ENTRIES_PER_BATCH)):
            yield pa.record_batch(list(map(list, zip(*chunk))), schema=batch.schema)


def _read_files(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    file_system, root = arrow_file_system(root_uri)
    for file in (file for batch in batches for file in batch.to_pylist()):
        with file_system.open_input_file(f"{root}/{file['name']}") as stream:
            yield pa.record_batch(
                {"file_path": [file["file_path"]], "content": [stream.read()]}
            )


def _write_files(
    root_uri: str, batches: Iterator[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    """Write each file to a temporary path and then move it into place, so task retries are idempotent."""
    file_system, root = arrow_file_system(root_uri)
    for batch in batches:
        for file_path, content in zip(batch["file_path"].to_pylist(), batch["content"]):
            target_path = f"{root}/{_UNSAFE_IN_PATH.sub(lambda match: f'%{ord(match[0]):02X}', file_path)}"
            temp_path = posixpath.join(
                posixpath.dirname(target_path), f"_pending-{uuid.uuid4().hex}"
            )
            file_system.create_dir(posixpath.dirname(target_path))
            with file_system.open_output_stream(temp_path, compression=None) as stream:
                stream.write(content.as_py())
            file_system.move(temp_path, target_path)
        yield batch.select(["file_path"])
