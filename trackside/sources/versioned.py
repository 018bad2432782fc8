"""Versioned outputs with atomic commits and immutable data files.

Each write goes to a new subdirectory (a part) and becomes visible only once a numbered commit log
entry under `_versions` references it. A job that fails mid-write therefore leaves the previous
version readable, and a job can safely replace the table it is reading.
"""

from __future__ import annotations

import json
import logging
from bisect import bisect_left
from collections.abc import Iterator
from contextlib import contextmanager
from dataclasses import asdict, dataclass, field
from functools import reduce
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from trackside.errors import StorageError
from trackside.sources.csv_files import read_csv, write_csv
from trackside.sources.literals import literal_table
from trackside.sources.locations import Location
from trackside.sources.schemas import require_columns

log = logging.getLogger(__name__)

# Maximum number of parts per table. A write that would exceed it triggers compaction.
_MAX_PARTS = 16


@dataclass(frozen=True)
class Version:
    """A commit log entry: the version number, its parts and its commit metadata (`notes`)."""

    number: int = 0
    parts: list[str] = field(default_factory=list)
    notes: dict[str, Any] = field(default_factory=dict)


class VersionedFolder:
    """A snapshot of a versioned directory as of opening, plus this instance's own commits."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.location = Location(spark, path)
        self._log = self.location / "_versions"
        self.version = self._latest()

    def _latest(self) -> Version:
        """Find the latest version by exponential search, relying on contiguous version numbers."""
        upper_bound = 1
        while self._entry(upper_bound).exists():
            upper_bound *= 2
        next_number = bisect_left(
            range(upper_bound),
            True,
            lo=upper_bound // 2 + 1,
            key=lambda n: not self._entry(n).exists(),
        )
        if next_number == 1:
            return Version()
        return Version(**json.loads(self._entry(next_number - 1).read_bytes()))

    def _entry(self, number: int) -> Location:
        return self._log / f"{number:012d}.json"

    @property
    def exists(self) -> bool:
        return self.version.number > 0

    @property
    def notes(self) -> dict[str, Any]:
        return self.version.notes

    @property
    def paths(self) -> list[str]:
        """The paths of the current version's parts, oldest first."""
        return [f"{self.location.path}/{part}" for part in self.version.parts]

    @contextmanager
    def new_version(self, *, keep: int = 0, **notes: Any) -> Iterator[str]:
        """Yield a path for a new part, and commit it with `notes` if the block succeeds.

        The new part replaces all but the oldest `keep` parts of the current version. The commit
        fails if a concurrent writer has committed since this directory was opened.
        """
        if self.location.is_file():
            raise StorageError(
                f"{self.location.path} is a plain file; name a folder as output"
            )
        number = self.version.number + 1
        part = f"v{number:06d}-{uuid4().hex[:8]}"
        yield f"{self.location.path}/{part}"
        self._commit([*self.version.parts[:keep], part], notes)
        log.info("Published %s", self.paths[-1])

    def note(self, **notes: Any) -> None:
        """Commit a metadata-only update, leaving the data files unchanged."""
        self._commit(self.version.parts, notes)

    def _commit(self, parts: list[str], notes: dict[str, Any]) -> None:
        version = Version(self.version.number + 1, parts, {**self.notes, **notes})
        self._entry(version.number).create(json.dumps(asdict(version)).encode())
        self.version = version


class VersionedTable(VersionedFolder):
    """A versioned Parquet or CSV table. Supports upserts when `key` is set.

    The schema, format and key are stored with the table, so only the first writer must supply them.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        schema: StructType | None = None,
        *,
        file_format: str | None = None,
        key: str | None = None,
    ):
        super().__init__(spark, path)
        self.schema = schema or self._stored_schema()
        self.file_format = file_format or self.notes.get("file_format", "parquet")
        self.key = key or self.notes.get("key")

    def read(self) -> DataFrame:
        """Read the current version, or return an empty DataFrame if nothing has been committed."""
        if not self.exists:
            return literal_table(self.spark, [], self.schema)
        stored_schema = self._stored_schema()
        require_columns(stored_schema.names, self.schema.names)
        if self.key is None or len(self.paths) == 1:
            rows = self._scan(self.paths, stored_schema)
        else:
            rows = self._overlay(
                *(self._scan([path], stored_schema) for path in self.paths)
            )
        return rows.select(*self.schema.names)

    def replace(self, rows: DataFrame, **notes: Any) -> None:
        """Replace the table's contents with `rows`."""
        self._write(rows, 0, notes)

    def append(self, rows: DataFrame, **notes: Any) -> None:
        """Append `rows` to the table.

        At the part limit, the newest parts are compacted with the new rows. An older part is included
        only if it spans no more commits than follow it, so old data is rarely rewritten.
        """
        keep = len(self.paths)
        if keep >= _MAX_PARTS:
            part_versions = [
                0,
                *(int(part[1:].partition("-")[0]) for part in self.version.parts),
            ]
            keep = _MAX_PARTS - 1
            while (
                keep
                and part_versions[keep] - part_versions[keep - 1]
                <= self.version.number + 1 - part_versions[keep]
            ):
                keep -= 1
            recent_df = self._scan(self.paths[keep:], self._stored_schema())
            rows = recent_df.unionByName(rows.select(*self.schema.names))
        self._write(rows, keep, notes)

    def upsert(self, rows: DataFrame, **notes: Any) -> None:
        """Upsert `rows`, which must be unique by key.

        Only the changes are written, and they are merged on read. At the part limit, the whole
        table is compacted instead.
        """
        if len(self.paths) < _MAX_PARTS:
            self.append(rows, **notes)
        else:
            self.replace(
                self._overlay(self.read(), rows.select(*self.schema.names)), **notes
            )

    def _stored_schema(self) -> StructType:
        return StructType.fromJson(self.notes.get("schema", {"fields": []}))

    def _overlay(self, base_df: DataFrame, *upserts: DataFrame) -> DataFrame:
        sequenced_dfs = (
            df.withColumn("_upsert", F.lit(n)) for n, df in enumerate(upserts)
        )
        changes_df = reduce(DataFrame.unionByName, sequenced_dfs)
        unchanged_df = base_df.join(changes_df, self.key, "left_anti")
        if len(upserts) > 1:
            recency_window = Window.partitionBy(self.key).orderBy(F.desc("_upsert"))
            changes_df = changes_df.withColumn(
                "_age", F.row_number().over(recency_window)
            )
            changes_df = changes_df.filter(F.col("_age") == 1)
        return unchanged_df.unionByName(changes_df.select(*base_df.columns))

    def _scan(self, paths: list[str], stored_schema: StructType) -> DataFrame:
        if self.notes["file_format"] == "csv":
            return read_csv(self.spark, paths, stored_schema, keep_empty_text=True)
        return self.spark.read.schema(stored_schema).parquet(*paths)

    def _write(self, rows: DataFrame, keep: int, notes: dict[str, Any]) -> None:
        rows = rows.select(
            *(F.col(column.name).cast(column.dataType) for column in self.schema)
        )
        table_metadata = {
            "file_format": self.file_format,
            "key": self.key,
            "schema": self.schema.jsonValue(),
        }
        with self.new_version(keep=keep, **table_metadata, **notes) as path:
            if self.file_format == "csv":
                write_csv(rows, path)
            else:
                rows.write.parquet(path)


def publish(
    rows: DataFrame, path: str, file_format: str = "parquet", **notes: Any
) -> DataFrame:
    """Replace the contents of the table at `path` with `rows` and read back the new version."""
    schema = rows.schema.toNullable()
    table = VersionedTable(rows.sparkSession, path, schema, file_format=file_format)
    table.replace(rows, **notes)
    return table.read()


def publish_file(
    spark: SparkSession, path: str, name: str, content: bytes, **notes: Any
) -> None:
    """Publish a single small file as the new version of the directory at `path`."""
    with VersionedFolder(spark, path).new_version(file=name, **notes) as part_dir:
        Location(spark, f"{part_dir}/{name}").create(content)


def publish_json(spark: SparkSession, path: str, name: str, content: Any) -> None:
    """Serialize `content` as JSON and publish it with `publish_file`."""
    publish_file(
        spark, path, name, json.dumps(content, indent=2, ensure_ascii=False).encode()
    )


def has_published_file(spark: SparkSession, path: str) -> bool:
    """Return whether `read_published_file` would find a file at `path`."""
    folder = VersionedFolder(spark, path)
    return "file" in folder.notes or folder.location.is_file()


def read_published_file(spark: SparkSession, path: str) -> bytes:
    """Read the latest file published at `path`, or `path` itself if it is a regular file."""
    folder = VersionedFolder(spark, path)
    if "file" in folder.notes:
        return Location(
            spark, f"{folder.paths[-1]}/{folder.notes['file']}"
        ).read_bytes()
    if not folder.location.is_file():
        raise StorageError(f"no file has been published at {path}")
    return folder.location.read_bytes()
