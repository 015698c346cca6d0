"""Versioned outputs with atomic overwrites and appends.

Each write goes to a new numbered folder, which is committed only once its marker file exists::

    output/v000001/data/...  output/v000001/_FINISHED
    output/v000002/data/...  (uncommitted, so readers ignore it)

An interrupted job therefore never corrupts earlier output, and overwriting does not require deleting
anything. Each output supports only one writer at a time.
"""

import re
from collections.abc import Callable, Iterator, Mapping
from contextlib import contextmanager

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from planlabel.runtime import map_concurrently
from planlabel.sources import filesystem
from planlabel.sources.tables import create_local_dataframe

DATA = "data"
_COMMIT_MARKER = "_FINISHED"
_BASIS_FILE = "_BASIS"


class VersionedFolder:
    """An output folder with numbered versions. Each stores its main table in ``data`` and may include other tables."""

    def __init__(self, spark: SparkSession, path: str) -> None:
        self.spark = spark
        self.path = str(path)
        self._written: list[str] = []

    def numbers(self) -> list[int]:
        """Return all version numbers, including uncommitted ones."""
        names = filesystem.list_child_names(self.spark, self.path, "v[0-9]*")
        return [int(name[1:]) for name in names if re.fullmatch(r"v\d{6,}", name)]

    def latest(self) -> str | None:
        """Return the folder of the latest committed version, if any."""
        return next(self._finished(), None)

    def latest_note(self) -> str | None:
        """Return the note stored with the latest committed version, if any."""
        latest_folder = self.latest()
        return latest_folder and filesystem.read_text_file(
            self.spark, f"{latest_folder}/{_COMMIT_MARKER}"
        )

    @contextmanager
    def publish(self, note: str = "", fingerprint: str | None = None) -> Iterator[str]:
        """Yield a new version's folder and commit it if the block exits successfully.

        ``fingerprint`` identifies all of the version's inputs. If the previous write had the same fingerprint and was
        not committed, its version is resumed.
        """
        version = max(self.numbers(), default=0)
        if not (
            fingerprint
            and version
            and not self._is_finished(version)
            and self._basis(version) == fingerprint
        ):
            version += 1
            if fingerprint:
                filesystem.create_file(
                    self.spark,
                    f"{self._folder(version)}/{_BASIS_FILE}",
                    fingerprint.encode(),
                )
        yield self._folder(version)
        filesystem.create_file(
            self.spark, f"{self._folder(version)}/{_COMMIT_MARKER}", note.encode()
        )

    def write(self, df: DataFrame) -> DataFrame:
        """Publish a DataFrame as a new Parquet version and return a DataFrame backed by the written files."""
        with self.publish() as folder:
            df.write.parquet(f"{folder}/{DATA}")
        self._written.append(folder)
        return self.spark.read.schema(df.schema).parquet(f"{folder}/{DATA}")

    def write_snapshot(self, df: DataFrame) -> DataFrame:
        """Like ``write``, but expire old snapshots of a table that one job overwrites repeatedly.

        The last two snapshots written by this instance are retained, since a reader may still be using
        the previous one. Versions from other runs are never deleted.
        """
        snapshot_df = self.write(df)
        if len(self._written) > 2:
            filesystem.remove_folder(self.spark, self._written.pop(0))
        return snapshot_df

    def read_latest(
        self, table: str = DATA, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read a table's latest committed version. If there is none and ``schema`` is given, the result is empty."""
        latest_folder = self.latest()
        return read_versions(
            self.spark, [latest_folder] if latest_folder else [], table, schema
        )

    def read_all(
        self, table: str = DATA, schema: StructType | str | None = None
    ) -> DataFrame:
        """Read an append-only table across all commits. If there are none and ``schema`` is given, the result is empty."""
        return read_versions(self.spark, list(self._finished()), table, schema)

    def _finished(self) -> Iterator[str]:
        versions_desc = sorted(self.numbers(), reverse=True)
        return (
            self._folder(version)
            for version in versions_desc
            if self._is_finished(version)
        )

    def _is_finished(self, version: int) -> bool:
        return filesystem.exists(
            self.spark, f"{self._folder(version)}/{_COMMIT_MARKER}"
        )

    def _basis(self, version: int) -> str | None:
        path = f"{self._folder(version)}/{_BASIS_FILE}"
        return (
            filesystem.read_text_file(self.spark, path)
            if filesystem.exists(self.spark, path)
            else None
        )

    def _folder(self, version: int) -> str:
        return f"{self.path}/v{version:06d}"


class MergedTable:
    """A merge-on-read table. ``merge_fn`` combines batches and must give the same result however they are grouped.

    Each batch is written as a separate delta. The table is compacted only when the deltas' total size exceeds that of
    the base, which keeps the merge cost proportional to the data loaded. Each version's commit note lists the
    earlier versions it builds on.
    """

    def __init__(
        self, spark: SparkSession, path: str, merge_fn: Callable[[DataFrame], DataFrame]
    ) -> None:
        self._versions = VersionedFolder(spark, path)
        self._reduce = merge_fn

    def merge(self, batch_df: DataFrame) -> None:
        """Merge a batch atomically. Readers do not see it until it is committed."""
        parts = self._parts()
        base_size, *delta_sizes = [
            filesystem.total_bytes(batch_df.sparkSession, self._folder(part))
            for part in parts
        ] or [0]
        if sum(delta_sizes) > base_size:
            batch_df, parts = self._reduce(self._read(parts).unionByName(batch_df)), []
        with self._versions.publish(note=" ".join(parts)) as folder:
            batch_df.write.parquet(f"{folder}/{DATA}")

    def read(self) -> DataFrame:
        """Return the table's current merged rows."""
        return self._reduce(self._read(self._parts()))

    def _parts(self) -> list[str]:
        latest_folder = self._versions.latest()
        return (
            [*self._versions.latest_note().split(), latest_folder.rpartition("/")[2]]
            if latest_folder
            else []
        )

    def _folder(self, part: str) -> str:
        return f"{self._versions.path}/{part}"

    def _read(self, parts: list[str]) -> DataFrame:
        return read_versions(self._versions.spark, list(map(self._folder, parts)))


def write_tables(folder: str, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
    """Write a version's named tables concurrently and return DataFrames backed by the written files."""
    spark = next(iter(tables.values())).sparkSession
    map_concurrently(
        spark, lambda name: tables[name].write.parquet(f"{folder}/{name}"), tables
    )
    return {
        name: read_versions(spark, [folder], name, df.schema)
        for name, df in tables.items()
    }


def read_versions(
    spark: SparkSession,
    folders: list[str],
    table: str = DATA,
    schema: StructType | str | None = None,
) -> DataFrame:
    """Read a table across versions. With no versions, return an empty DataFrame if ``schema`` is given, or else raise."""
    paths = [f"{folder}/{table}" for folder in folders]
    if schema is not None:
        return (
            spark.read.schema(schema).parquet(*paths)
            if paths
            else create_local_dataframe(spark, [], schema)
        )
    if not paths:
        raise FileNotFoundError(f"No version of the table {table} has been published")
    return spark.read.parquet(*paths)


def resolve_input(spark: SparkSession, path: str) -> str:
    """Return the data path of the latest committed version, or ``path`` itself if the input is not versioned."""
    if not filesystem.exists(spark, path):
        raise FileNotFoundError(f"No input at {path}")
    output = VersionedFolder(spark, path)
    if latest_folder := output.latest():
        return resolve_input(spark, f"{latest_folder}/{DATA}")
    if output.numbers():
        raise FileNotFoundError(f"The job that writes {path} has not finished yet")
    return str(path)
