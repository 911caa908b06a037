"""Versioned Parquet tables with atomic commits.

Each write goes to a new folder and is committed by a small JSON record in ``_versions`` that lists the table's
folders. Readers therefore see the latest committed version, an interrupted job never exposes a partial write, and no
files are overwritten or deleted. A table supports only one writer at a time.
"""

import json
import math
import uuid
from collections.abc import Iterable, Sequence
from functools import reduce
from typing import Any

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql.functions import desc, lit, row_number
from pyspark.sql.types import StructType

from tillcast.sources.locations import Location


class VersionLog:
    """A log of sequentially numbered commit records for one folder."""

    def __init__(self, spark: SparkSession, path: str):
        self.root = Location(spark, path)
        self._log = self.root / "_versions"
        commit_files = [name for name in self._log.names() if name.endswith(".json")]
        self.number = int(commit_files[-1].removesuffix(".json")) if commit_files else 0
        self.record: dict[str, Any] = (
            json.loads((self._log / commit_files[-1]).read_text())
            if commit_files
            else {}
        )

    def new_folder(self) -> str:
        """Generate a folder name for the next version that is unique across write attempts."""
        return f"v{self.number + 1:08d}-{uuid.uuid4().hex[:8]}"

    def publish(self, record: dict[str, Any]) -> None:
        """Commit ``record`` as the next version. Fails if another writer has committed since this log was opened."""
        (self._log / f"{self.number + 1:08d}.json").create_text(json.dumps(record))
        self.number, self.record = self.number + 1, record


class Table:
    """A versioned table, optionally partitioned by an integer column to allow per-partition overwrites.

    Keyword arguments to a write are stored as commit metadata in ``notes``. They are committed atomically with the
    data, so a job can use them to track its progress.
    """

    def __init__(self, spark: SparkSession, path: str, partition_by: str | None = None):
        self.spark = spark
        self._versions = VersionLog(spark, path)
        self.path = self._versions.root.path
        self.partition_by = self._versions.record.get("partition_by", partition_by)

    @property
    def version(self) -> int:
        return self._versions.number

    @property
    def exists(self) -> bool:
        return self.version > 0

    @property
    def notes(self) -> dict[str, Any]:
        return self._versions.record.get("notes", {})

    @property
    def folders(self) -> list[str]:
        """The current version's data folders, oldest first. For a partitioned table, these are partition folders."""
        if self.partition_by:
            active_partitions = [
                (part, value) for part in self._parts for value in part["partitions"]
            ]
            return [
                f"{self._path_of(part)}/{self.partition_by}={value}"
                for part, value in active_partitions
            ]
        return [self._path_of(part) for part in self._parts]

    def read(
        self, after_version: int = 0, through_version: float = math.inf
    ) -> DataFrame:
        """Read the current rows, optionally only those written in versions ``(after_version, through_version]``."""
        if not self.exists:
            raise FileNotFoundError(f"no table has been published at {self.path}")
        schema = StructType.fromJson(self._versions.record["schema"])
        parts = [
            part
            for part in self._parts
            if after_version < part["version"] <= through_version
        ]
        if not self.partition_by or not parts:
            return self.spark.read.schema(schema).parquet(*map(self._path_of, parts))
        part_dfs = [
            self.spark.read.schema(schema)
            .parquet(self._path_of(part))
            .filter(
                f"{self.partition_by} IN ({', '.join(map(str, part['partitions']))})"
            )
            for part in parts
        ]
        return reduce(DataFrame.unionByName, part_dfs).select(*schema.names)

    def replace(self, rows: DataFrame, **notes: Any) -> "Table":
        """Replace the entire table with ``rows``."""
        return self._publish(rows, [], notes)

    def append(self, rows: DataFrame, **notes: Any) -> "Table":
        """Append ``rows`` to the table."""
        return self._publish(rows, self._parts, notes)

    def replace_partitions(
        self, rows: DataFrame, partitions: Iterable[int], **notes: Any
    ) -> "Table":
        """Replace the given partitions with ``rows``, without rewriting the files of other partitions."""
        replaced_partitions = set(partitions)
        retained_parts = [
            {
                **part,
                "partitions": sorted(set(part["partitions"]) - replaced_partitions),
            }
            for part in self._parts
        ]
        return self._publish(rows, retained_parts, notes)

    @property
    def _parts(self) -> list[dict[str, Any]]:
        return self._versions.record.get("parts", [])

    def _path_of(self, part: dict[str, Any]) -> str:
        return f"{self.path}/{part['folder']}"

    def _publish(
        self,
        rows: DataFrame,
        retained_parts: list[dict[str, Any]],
        notes: dict[str, Any],
    ) -> "Table":
        new_part = {"folder": self._versions.new_folder(), "version": self.version + 1}
        rows.write.parquet(self._path_of(new_part), partitionBy=self.partition_by)
        parts = [*retained_parts, new_part]
        if self.partition_by:
            prefix = f"{self.partition_by}="
            names = Location(self.spark, self._path_of(new_part)).names()
            new_part["partitions"] = sorted(
                int(name.removeprefix(prefix))
                for name in names
                if name.startswith(prefix)
            )
            parts = [part for part in parts if part["partitions"]]
        self._versions.publish(
            {
                "schema": rows.schema.jsonValue(),
                "partition_by": self.partition_by,
                "parts": parts,
                "notes": {**self.notes, **notes},
            }
        )
        return self


class KeyedTable(Table):
    """A merge-on-read table with one row per key, designed for frequent small upserts.

    An upsert writes only the changed rows, so its cost scales with the change rather than the table size. Reads
    return the latest row per key, and the table is compacted once ``max_folders`` folders have accumulated.
    """

    def __init__(
        self, spark: SparkSession, path: str, keys: Sequence[str], max_folders: int = 16
    ):
        super().__init__(spark, path)
        self.keys = list(keys)
        self.max_folders = max_folders

    def append(self, rows: DataFrame, **notes: Any) -> "Table":
        """Upsert ``rows``, replacing existing rows with matching keys. The input must have one row per key."""
        updates_df = rows.withColumn("revision", lit(self.version + 1))
        if len(self._parts) < self.max_folders:
            return super().append(updates_df, **notes)
        return super().replace(
            self._latest(super().read().unionByName(updates_df)), **notes
        )

    def replace(self, rows: DataFrame, **notes: Any) -> "Table":
        return super().replace(
            rows.withColumn("revision", lit(self.version + 1)), **notes
        )

    def read(
        self, after_version: int = 0, through_version: float = math.inf
    ) -> DataFrame:
        return self._latest(super().read(after_version, through_version)).drop(
            "revision"
        )

    def _latest(self, rows: DataFrame) -> DataFrame:
        revision_window = Window.partitionBy(*self.keys).orderBy(desc("revision"))
        return (
            rows.withColumn("_age", row_number().over(revision_window))
            .filter("_age = 1")
            .drop("_age")
        )
