"""Versioned output tables with atomic commits.

Spark's overwrite mode deletes the old output before the new one exists, so a failed rerun loses a report.
Instead, each write goes to a new directory and is then committed by writing a small manifest::

    {path}/data/{write id}/...           immutable Parquet files
    {path}/versions/0000000007.json      manifest mapping each part to its directory

Only staging data is deleted: superseded directories remain as an audit trail. A table supports only one
writer at a time.
"""

from __future__ import annotations

import json
import uuid
from collections.abc import Iterable, Iterator, Mapping, Sequence
from contextlib import contextmanager
from urllib.parse import unquote

from pyspark.sql import (
    Column,
    DataFrame,
    DataFrameReader,
    DataFrameWriter,
    SparkSession,
    Window,
)
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from ledger_audit.sources.files import Location

# Compaction threshold for tables that add a part with every batch.
MAX_PARTS = 16


class PublishedTable:
    """A Parquet table made of named parts (e.g. one per report) that can be replaced independently.

    An instance sees a snapshot of the table from when it was opened, plus its own writes.
    """

    def __init__(self, spark: SparkSession, path: str):
        self.spark, self.path = spark, path
        self._versions = Location(spark, f"{path}/versions")
        manifest_files = [
            name for name in self._versions.names() if name.endswith(".json")
        ]
        manifest = (
            json.loads((self._versions / manifest_files[-1]).read_text())
            if manifest_files
            else {}
        )
        self.version: int = manifest.get("version", 0)
        self.parts: dict[str, str | None] = manifest.get("parts", {})
        self.notes: dict[str, str] = manifest.get("notes", {})
        self._schema = manifest.get("schema")

    def read(self, parts: Iterable[str] | None = None) -> DataFrame:
        """Read the given parts, or the whole table by default."""
        if self._schema is None:
            raise FileNotFoundError(f"nothing has been published at {self.path}")
        folders = [
            self.parts[name] for name in (self.parts if parts is None else parts)
        ]
        reader = self.spark.read.schema(StructType.fromJson(self._schema))
        return self._load(
            reader, [f"{self.path}/{folder}" for folder in folders if folder]
        )

    def replace(self, df: DataFrame, part: str = "all") -> None:
        """Overwrite the whole table with ``df``."""
        self._commit({part: self._write(df)}, df.schema)

    def publish(self, df: DataFrame, part: str) -> None:
        """Add a part, replacing any existing part with the same name."""
        self._commit(self.parts | {part: self._write(df)}, df.schema)

    def publish_each(
        self, df: DataFrame, by: str, parts: Iterable[str], sort_cols: Sequence[str]
    ) -> None:
        """Add or replace one part per value of ``by`` in a single write. Any ``parts`` without rows become empty."""
        sorted_df = df.withColumn(
            "_part", F.col(by).cast("string")
        ).sortWithinPartitions("_part", *sort_cols)
        folder = self._write(sorted_df, "_part")
        names = [
            name
            for name in Location(self.spark, f"{self.path}/{folder}").names()
            if name.startswith("_part=")
        ]
        written_parts = {
            unquote(name.removeprefix("_part=")): f"{folder}/{name}" for name in names
        }
        self._replace_parts(dict.fromkeys(parts) | written_parts, df.schema)

    @contextmanager
    def drafts(self) -> Iterator[PublishedTable]:
        """Yield a staging table hidden from readers. Parts not promoted by :meth:`adopt` are discarded on exit."""
        with Location(self.spark, self.path).drafts() as staging_dir:
            staging_table = type(self)(self.spark, str(staging_dir))
            staging_table.version = self.version
            yield staging_table

    def adopt(self, staging_table: PublishedTable, parts: Sequence[str]) -> None:
        """Move staged parts into this table, adding or replacing them in one atomic commit.

        The parts must have been written to a :meth:`drafts` table with :meth:`publish_each`.
        """
        staged_parts = {name: staging_table.parts[name] for name in parts}
        source = Location(self.spark, staging_table.path)
        target = Location(self.spark, self.path)
        for folder in filter(None, staged_parts.values()):
            (source / folder).move_to(target / folder)
        self._replace_parts(staged_parts, StructType.fromJson(staging_table._schema))

    def fold(self, parts: Sequence[str]) -> None:
        """Compact ``parts`` into one if there are more than ``MAX_PARTS``, to keep reads cheap.

        The compacted part takes the name of the last one.
        """
        if len(parts) > MAX_PARTS:
            other_parts = {
                name: folder for name, folder in self.parts.items() if name not in parts
            }
            df = self.read(parts)
            self._commit({parts[-1]: self._write(df)} | other_parts, df.schema)

    def annotate(self, notes: Mapping[str, str]) -> None:
        """Attach notes to parts. A note is cleared when :meth:`publish_each` or :meth:`adopt` replaces its part."""
        self.notes = self.notes | dict(notes)
        self._commit(self.parts, StructType.fromJson(self._schema))

    def _replace_parts(
        self, replacements: dict[str, str | None], schema: StructType
    ) -> None:
        self.notes = {
            name: note for name, note in self.notes.items() if name not in replacements
        }
        self._commit(self.parts | replacements, schema)

    def _write(self, df: DataFrame, *partition_by: str) -> str:
        folder = f"data/{self.version + 1:06d}-{uuid.uuid4().hex[:8]}"
        self._save(df.write.partitionBy(*partition_by), f"{self.path}/{folder}")
        return folder

    def _load(self, reader: DataFrameReader, folders: list[str]) -> DataFrame:
        return reader.parquet(*folders)

    def _save(self, writer: DataFrameWriter, folder: str) -> None:
        writer.parquet(folder)

    def _commit(self, parts: dict[str, str | None], schema: StructType) -> None:
        version = self.version + 1
        manifest = {
            "version": version,
            "parts": parts,
            "notes": self.notes,
            "schema": schema.jsonValue(),
        }
        (self._versions / f"{version:010d}.json").create(json.dumps(manifest))
        self.version, self.parts, self._schema = version, parts, manifest["schema"]


def publish_table(df: DataFrame, path: str) -> DataFrame:
    """Atomically overwrite the table at ``path`` with ``df``, and read it back."""
    table = PublishedTable(df.sparkSession, path)
    table.replace(df)
    return table.read()


class KeyedTable:
    """A merge-on-read published table that supports upserts and deletes by key.

    Each batch writes only its changes, and readers select the latest version of each key. The changes are
    compacted into one part every ``max_parts`` batches, which also bounds the size of each key's window
    partition on read.
    """

    def __init__(
        self,
        spark: SparkSession,
        path: str,
        key: Sequence[str],
        max_parts: int = MAX_PARTS,
    ):
        self._stored = PublishedTable(spark, path)
        self._key, self._max_parts = list(key), max_parts

    @property
    def version(self) -> int:
        return self._stored.version

    def read(self) -> DataFrame:
        return self._latest(self._stored.read()).drop("_version", "_deleted")

    def upsert(self, df: DataFrame, delete_condition: Column | None = None) -> None:
        """Insert or replace the rows for each key in ``df``. This operation is idempotent."""
        is_deleted = F.lit(False) if delete_condition is None else delete_condition
        changes = df.withColumns(
            {"_version": F.lit(self.version + 1), "_deleted": is_deleted}
        )
        part = str(self.version + 1)
        if len(self._stored.parts) < self._max_parts:
            self._stored.publish(changes, part)
        else:
            self._stored.replace(
                self._latest(self._stored.read().unionByName(changes)), part
            )

    def _latest(self, changes: DataFrame) -> DataFrame:
        max_version = F.max("_version").over(Window.partitionBy(*self._key))
        return (
            changes.withColumn("_newest", max_version)
            .filter("_version = _newest AND NOT _deleted")
            .drop("_newest")
        )
