"""A Parquet table with atomic writes."""

import uuid
from collections.abc import Sequence
from dataclasses import dataclass
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StringType, StructField, StructType

from dealhouse.sources.locations import NO_AGE_LIMIT, Location


class Write(NamedTuple):
    """A committed write. ``mode`` is ``append`` or ``replace``, and ``token`` is an optional idempotency token."""

    number: int
    mode: str
    token: str = ""

    @classmethod
    def from_folder(cls, name: str) -> "Write":
        """Parse a write from its directory name."""
        number, *rest = name.removeprefix("write=").split("-", 2)
        return cls(int(number), *rest)

    @property
    def folder(self) -> str:
        """The directory name, in Hive partition format so that Spark can read multiple writes as one table."""
        return f"write={self.number:08d}-{self.mode}" + (
            f"-{self.token}" if self.token else ""
        )


@dataclass(frozen=True)
class Table:
    """A table stored as one subdirectory of Parquet files per write, such as ``write=00000003-append``.

    Each write goes to a hidden directory and is committed by renaming it. Committed files are never modified
    or deleted, so readers get snapshot isolation and a job can overwrite the table it is reading.
    Concurrent writers are not supported.

    The initial data comes from ``parent`` if set, otherwise from a snapshot at ``<path>.parquet``.
    Both are read in place and never modified.
    """

    spark: SparkSession
    path: str
    schema: StructType
    partition_by: Sequence[str] = ()
    parent: "Table | None" = None

    def find(self) -> DataFrame | None:
        """Return the table's current rows, or None if it does not exist."""
        writes = self.live_writes()
        base_df = (
            None if writes and writes[0].mode == "replace" else self._starting_rows()
        )
        if not writes:
            return base_df
        return (
            self.read_writes(writes)
            if base_df is None
            else base_df.union(self.read_writes(writes))
        )

    def read(self) -> DataFrame:
        """Return the table's current rows, or an empty DataFrame if it does not exist."""
        df = self.find()
        return self.no_rows() if df is None else df

    def no_rows(self) -> DataFrame:
        """Return an empty DataFrame with the table's schema."""
        return self._conform(self.spark.range(0).filter(F.lit(False)))

    def append(self, df: DataFrame, token: str = "") -> DataFrame:
        """Append ``df`` and return the written rows. The write is skipped if ``token`` is already committed.

        Columns are matched by name, and missing columns are filled with nulls.
        """
        return self._write(df, "append", token)

    def replace(self, df: DataFrame, token: str = "") -> DataFrame:
        """Overwrite the table with ``df``. Otherwise behaves like ``append``."""
        return self._write(df, "replace", token)

    def stream(self, bookmark_dir: str) -> DataFrame:
        """Stream the table's rows as of the first call, followed by later appends.

        The starting write number is saved in ``bookmark_dir`` so that later overwrites do not emit duplicates.
        """
        if not Location(self.spark, f"{bookmark_dir}/from").children():
            last_overwrite = max(
                (write.number for write in self.writes() if write.mode == "replace"),
                default=0,
            )
            Location(self.spark, f"{bookmark_dir}/from/{last_overwrite}").make_folder()
        start = int(Location(self.spark, f"{bookmark_dir}/from").children()[0])

        Location(self.spark, self.path).make_folder()
        data_fields = [
            field for field in self.schema if field.name not in self.partition_by
        ]
        partition_fields = [
            StructField("write", StringType()),
            *(self.schema[name] for name in self.partition_by),
        ]
        number = F.split("write", "-")[0].cast("int")
        mode = F.split("write", "-")[1]
        df = self._stream_files(self.path, StructType(data_fields + partition_fields))
        df = df.filter(
            (number == start) | ((number > start) & (mode == "append"))
        ).select(*self.schema.names)
        if start:
            return df
        if self.parent:
            return df.union(self.parent.stream(f"{bookmark_dir}/parent"))
        # Use a glob pattern so the snapshot can be a file, a directory or missing.
        return df.unionByName(self._stream_files(f"{self.path}[.]parquet", self.schema))

    def writes(self) -> list[Write]:
        """Return all committed writes, oldest first."""
        names = Location(self.spark, self.path).children()
        return sorted(
            Write.from_folder(name) for name in names if name.startswith("write=")
        )

    def live_writes(self) -> list[Write]:
        """Return the writes that make up the current table: the latest overwrite and all later appends."""
        writes = self.writes()
        return writes[
            max(
                (
                    index
                    for index, write in enumerate(writes)
                    if write.mode == "replace"
                ),
                default=0,
            ) :
        ]

    def read_writes(self, writes: Sequence[Write]) -> DataFrame:
        """Return the rows of one or more of the table's writes."""
        reader = self.spark.read.schema(self.schema).option("basePath", self.path)
        return reader.parquet(*(f"{self.path}/{write.folder}" for write in writes)).to(
            self.schema
        )

    def _starting_rows(self) -> DataFrame | None:
        if self.parent:
            return self.parent.find()
        snapshot_path = f"{self.path}.parquet"
        if not Location(self.spark, snapshot_path).exists():
            return None
        return self.spark.read.schema(self.schema).parquet(snapshot_path)

    def _stream_files(self, path: str, schema: StructType) -> DataFrame:
        return (
            self.spark.readStream.schema(schema).options(**NO_AGE_LIMIT).parquet(path)
        )

    def _write(self, df: DataFrame, mode: str, token: str) -> DataFrame:
        writes = self.writes()
        if already_committed := [
            write for write in writes if token and write.token == token
        ]:
            return self.read_writes(already_committed)
        temp_path = f"{self.path}/_pending-{uuid.uuid4().hex}"
        self._conform(df).write.partitionBy(*self.partition_by).parquet(temp_path)
        write = Write(writes[-1].number + 1 if writes else 1, mode, token)
        Location(self.spark, temp_path).rename(
            Location(self.spark, f"{self.path}/{write.folder}")
        )
        return self.read_writes([write])

    def _conform(self, df: DataFrame) -> DataFrame:
        quoted_columns = {name: f"`{name}`" for name in df.columns}
        return df.selectExpr(
            *(
                f"CAST({quoted_columns.get(field.name, 'NULL')} AS {field.dataType.simpleString()}) AS `{field.name}`"
                for field in self.schema
            )
        )
