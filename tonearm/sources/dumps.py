"""Dumps: immutable table exports for downstream systems or later restores."""

import re
from collections.abc import Mapping
from datetime import datetime, timezone
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tonearm.session import configure, map_concurrently
from tonearm.sources.files import Folder
from tonearm.sources.formats import Output, create_reader
from tonearm.sources.scratch import new_scratch_path

SCHEMA_VERSION = 1
MANIFEST = "dump.json"
FULL, INCREMENTAL = "full", "incremental"


class DumpError(Exception):
    """Raised when a dump is missing, is incomplete or has an unsupported schema version."""


class Dump:
    """A dump with one directory per table and a manifest, written last as the completion marker."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = configure(spark)
        self._folder = Folder(spark, path)
        self.path = self._folder.path

    @property
    def is_whole(self) -> bool:
        """Whether the dump is complete, i.e. its manifest exists."""
        return self._folder.has(MANIFEST)

    @property
    def manifest(self) -> dict[str, Any]:
        """The dump's metadata. Raises `DumpError` if it is missing or the schema version is unsupported."""
        manifest = self._folder.read_record(MANIFEST) if self.is_whole else {}
        if manifest.get("schema_version") != SCHEMA_VERSION:
            raise DumpError(
                f"{self.path} has schema version {manifest.get('schema_version')}, not {SCHEMA_VERSION}"
            )
        return manifest

    def write(self, tables: Mapping[str, Output], **metadata: Any) -> "Dump":
        """Write the tables, then a manifest with their schemas, a timestamp and `metadata` such as time bounds."""
        map_concurrently(
            self.spark, lambda name: tables[name].write(f"{self.path}/{name}"), tables
        )
        table_specs = {
            name: {
                "format": output.file_format,
                "schema": output.rows.schema.simpleString(),
            }
            for name, output in tables.items()
        }
        manifest = {
            "schema_version": SCHEMA_VERSION,
            "dumped_at": datetime.now(timezone.utc),
            "tables": table_specs,
        }
        self._folder.add_record(MANIFEST, {**manifest, **metadata})
        return self

    def read(self, table: str, schema: str | None = None) -> DataFrame:
        """Read a table with the given schema, defaulting to the schema in the manifest."""
        spec = self.manifest["tables"][table]
        declared = StructType.fromDDL(schema or spec["schema"])
        return (
            create_reader(self.spark, spec["format"], declared)
            .load(f"{self.path}/{table}")
            .select(*declared.names)
        )


class DumpSeries:
    """A directory of numbered dumps named `<id>-<type>`. `root` defaults to a scratch directory."""

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = spark
        self._folder = Folder(spark, root or new_scratch_path(spark, "dumps"))
        self.root = self._folder.path

    def ids(self, dump_type: str = r"\w+") -> list[int]:
        """Return dump IDs in ascending order, optionally filtered by type. Includes incomplete dumps."""
        matches = (
            re.fullmatch(rf"(\d+)-{dump_type}", name) for name in self._folder.names()
        )
        return sorted(int(match[1]) for match in matches if match)

    def dump(self, dump_id: int, dump_type: str) -> Dump:
        """Return a handle to the dump with this ID and type, which may not exist yet."""
        return Dump(self.spark, f"{self.root}/{dump_id}-{dump_type}")

    def next_id(self) -> int:
        """Return the highest existing dump ID plus one, or 0 if there are no dumps."""
        return max(self.ids(), default=-1) + 1

    def next(self, dump_type: str) -> Dump:
        """Return a handle to a new dump with the next ID."""
        return self.dump(self.next_id(), dump_type)

    def newest_id(self, dump_type: str) -> int:
        """Return the ID of the latest complete dump of the given type."""
        for dump_id in reversed(self.ids(dump_type)):
            if self.dump(dump_id, dump_type).is_whole:
                return dump_id
        raise DumpError(f"{self.root} has no {dump_type} dump")
