"""Atomic commits across multiple Parquet tables.

Writes to multiple folders are not atomic, so a job writes to new folders and then commits a small versioned
manifest that lists the folders of every table. Readers use the latest manifest. A job that fails before the commit
publishes nothing, and published data is never modified or deleted. Each location supports one writer at a time.
"""

import json
import re
from collections.abc import Mapping
from dataclasses import dataclass, field
from functools import partial
from typing import Any
from uuid import uuid4

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tillroll.session import run_concurrently
from tillroll.sources import files

_VERSION_FOLDER_PATTERN = re.compile(r"v\d+-[0-9a-f]{12}")


@dataclass
class Snapshot:
    """The last published version of a location's tables, plus any uncommitted writes made through this object."""

    spark: SparkSession
    location: str
    version: int = 0
    folders: dict[str, list[str]] = field(default_factory=dict)
    schemas: dict[str, dict] = field(default_factory=dict)
    notes: dict[str, Any] = field(default_factory=dict)

    @classmethod
    def latest(cls, spark: SparkSession, location: str) -> "Snapshot":
        """Load the latest snapshot of a location, or an empty one if nothing has been published."""
        manifests = [
            name
            for name in files.list_dir(spark, f"{location}/_versions")
            if name.endswith(".json")
        ]
        if not manifests:
            return cls(spark, location)
        return cls(
            spark,
            location,
            **json.loads(
                files.read_text(spark, f"{location}/_versions/{manifests[-1]}")
            ),
        )

    def emptied(self) -> "Snapshot":
        """Return a snapshot at the same version with no tables or ``notes`` metadata, for a full overwrite."""
        return Snapshot(self.spark, self.location, self.version)

    def __contains__(self, table: str) -> bool:
        return table in self.folders

    def paths(self, table: str) -> list[str]:
        """Return the fully qualified paths of a table's folders, oldest first."""
        if table not in self:
            raise FileNotFoundError(
                f"No table {table!r} has been published in {self.location}."
            )
        root = files.qualify_path(self.spark, self.location)
        return [
            folder if ":/" in folder else f"{root}/{folder}"
            for folder in self.folders[table]
        ]

    def read(self, table: str, paths: list[str] | None = None) -> DataFrame:
        """Read a table, optionally restricted to the given ``paths``."""
        paths = self.paths(table) if paths is None else paths
        return self.spark.read.schema(StructType.fromJson(self.schemas[table])).parquet(
            *paths
        )

    def stale_folders(self) -> list[str]:
        """List the unreferenced folders left by earlier versions and aborted runs, for manual cleanup."""
        referenced = {
            "/".join(path.split("/")[:2])
            for paths in self.folders.values()
            for path in paths
        }
        return [
            f"{self.location}/{table}/{name}"
            for table in files.list_dir(self.spark, self.location)
            for name in files.list_dir(self.spark, f"{self.location}/{table}")
            if _VERSION_FOLDER_PATTERN.fullmatch(name)
            and f"{table}/{name}" not in referenced
        ]

    def fresh_folder(self, table: str) -> str:
        """Generate a unique folder path for a table, relative to the location."""
        return f"{table}/v{self.version + 1:06d}-{uuid4().hex[:12]}"

    def define(self, table: str, folders: list[str], schema: StructType) -> None:
        """Register a table's schema and its folders or files, as paths relative to the location or full URIs."""
        self.folders[table] = folders
        self.schemas[table] = schema.jsonValue()

    def forget(self, *tables: str) -> None:
        """Drop tables from the next version. Their files are retained for readers of earlier versions."""
        for table in tables:
            self.folders.pop(table, None)
            self.schemas.pop(table, None)

    def append(
        self,
        table: str,
        rows: DataFrame,
        parquet_options: Mapping[str, str] | None = None,
    ) -> DataFrame:
        """Append rows to a table, casting them to its existing schema, and return the written rows."""
        if table in self:
            rows = rows.to(StructType.fromJson(self.schemas[table]))
        folder = self.fresh_folder(table)
        rows.write.options(**parquet_options or {}).parquet(f"{self.location}/{folder}")
        self.define(
            table, [*self.folders.get(table, []), folder], rows.schema.toNullable()
        )
        return self.read(table, [f"{self.location}/{folder}"])

    def replace(self, table: str, rows: DataFrame) -> DataFrame:
        """Overwrite a table and return the written rows."""
        self.forget(table)
        return self.append(table, rows)

    def append_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Append to multiple tables concurrently."""
        writes = {
            table: partial(self.append, table, rows) for table, rows in tables.items()
        }
        return run_concurrently(self.spark, writes)

    def replace_all(self, tables: Mapping[str, DataFrame]) -> dict[str, DataFrame]:
        """Overwrite multiple tables concurrently."""
        self.forget(*tables)
        return self.append_all(tables)

    def publish(self) -> None:
        """Atomically commit all tables and ``notes`` metadata. Fails if another job has committed in the meantime."""
        version = self.version + 1
        manifest = {
            "version": version,
            "folders": self.folders,
            "schemas": self.schemas,
            "notes": self.notes,
        }
        files.create_text_file(
            self.spark,
            f"{self.location}/_versions/{version:012d}.json",
            json.dumps(manifest),
        )
        self.version = version


def publish_table(rows: DataFrame, location: str, table: str) -> DataFrame:
    """Create or overwrite a table, publish the new version, and return the written rows."""
    snapshot = Snapshot.latest(rows.sparkSession, location)
    written = snapshot.replace(table, rows)
    snapshot.publish()
    return written
