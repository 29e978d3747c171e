"""Versioned table storage with atomic commits, so that readers never see a partial write.

Every write goes to a new folder, `<root>/<table>/write=<id>`. A numbered manifest in `<root>/_versions` then lists
the folders that make up each table. Readers use the latest manifest, so an interrupted job leaves the previous
version intact, and multiple tables and their metadata are updated atomically.
"""

import threading
from collections.abc import Collection, Mapping
from typing import Any

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.types import StructType

from tonearm.session import configure, map_concurrently
from tonearm.sources.files import Folder, OwnFolder
from tonearm.sources.formats import Output, create_reader
from tonearm.sources.scratch import new_scratch_path

RETAINED_VERSIONS = 3
FOLDERS_PER_MERGE = 64

Writes = Mapping[str, DataFrame | Output]


def _commit_file_name(version: int) -> str:
    return f"{version:012d}.json"


def _get_write_folder(path: str) -> str:
    """Return the path up to and including its `write=<id>` folder."""
    table_path, separator, suffix = path.rpartition("/write=")
    return table_path + separator + suffix.partition("/")[0]


class Store:
    """A folder of tables that are committed atomically. Only one job may write to it at a time.

    Without a `root`, the store is created in scratch space and deleted when the application exits.
    """

    def __init__(self, spark: SparkSession, root: str | None = None):
        self.spark = configure(spark)
        self.root = str(root or new_scratch_path(spark, "store")).rstrip("/")
        self._versions = Folder(spark, f"{self.root}/_versions")
        self._newest_seen = 0
        self._written: list[OwnFolder] = []
        self._lock = threading.Lock()

    def _records(self, count: int) -> list[dict[str, Any]]:
        """Return the latest `count` manifests. Versions are contiguous, so exponential search avoids a file listing."""
        latest, step = self._newest_seen, 1
        while step:
            found = self._versions.has(_commit_file_name(latest + step))
            latest, step = (latest + step, 2 * step) if found else (latest, step // 2)
        self._newest_seen = latest
        return [
            self._versions.read_record(_commit_file_name(version))
            for version in range(1, latest + 1)[-count:]
        ]

    def _current(self) -> dict[str, Any]:
        return (self._records(1) or [{"version": 0, "tables": {}, "properties": {}}])[0]

    @property
    def version(self) -> int:
        """The number of commits so far."""
        return self._current()["version"]

    @property
    def properties(self) -> dict[str, Any]:
        """The metadata recorded by commits: parameters, time bounds and progress."""
        return self._current()["properties"]

    def has(self, table: str) -> bool:
        """Return whether the table has been published."""
        return table in self._current()["tables"]

    def folders(self, table: str) -> list[str]:
        """Return the table's current data folders, for readers outside Spark."""
        return self._paths(table, self._current()["tables"][table])

    def _paths(self, table: str, entry: dict[str, Any]) -> list[str]:
        return [f"{self.root}/{table}/{name}" for name in entry["folders"]]

    def read(self, table: str) -> DataFrame:
        """Read the table's current snapshot. Later commits do not affect the returned DataFrame."""
        entry = self._current()["tables"].get(table)
        if entry is None:
            raise LookupError(f"{self.root} has no table {table}")
        return self._read(table, entry)

    def _read(self, table: str, entry: dict[str, Any]) -> DataFrame:
        schema = StructType.fromDDL(entry["schema"])
        reader = create_reader(self.spark, entry["format"], schema).option(
            "basePath", f"{self.root}/{table}"
        )
        return reader.load(self._paths(table, entry)).selectExpr(
            *(f"`{name}`" for name in schema.names)
        )

    def partitions(self, table: str, depth: int) -> list[str]:
        """List the current partitions of a table with `depth` partition columns, as `write=<id>/<column>=<value>/...`."""
        table_folder = Folder(self.spark, f"{self.root}/{table}")
        return [
            path
            for name in self._current()["tables"][table]["folders"]
            for path in (
                [name] if "/" in name else table_folder.matching(name + "/*=*" * depth)
            )
        ]

    def commit(
        self,
        replace: Writes | None = None,
        append: Writes | None = None,
        properties: Mapping[str, Any] | None = None,
        retire: Collection[str] = (),
    ) -> None:
        """Atomically overwrite the `replace` tables, append to the `append` tables and update `properties`.

        Appended rows replace the partitions in `retire` (see `partitions`), without rewriting the rest of the table.
        """
        append = append or {}
        write_results = map_concurrently(
            self.spark,
            lambda item: self._write(*item),
            {**(replace or {}), **append}.items(),
        )
        with self._lock:
            manifest = self._current()
            for table, entry, folder in write_results:
                if table in append and table in manifest["tables"]:
                    entry["folders"][:0] = self._without(
                        table, manifest["tables"][table]["folders"], retire
                    )
                manifest["tables"][table] = entry
                self._written.append(folder)
            manifest["properties"].update(properties or {})
            manifest["version"] += 1
            self._versions.add_record(_commit_file_name(manifest["version"]), manifest)
            if manifest["version"] > RETAINED_VERSIONS:
                self._remove_own_retired_folders()

    def _without(
        self, table: str, folders: list[str], retire: Collection[str]
    ) -> list[str]:
        """Return `folders` excluding `retire`. A partially retired write expands to its remaining partitions."""
        depth = max(
            (name.count("/") for name in retire if name.partition("/")[0] in folders),
            default=0,
        )
        return [
            name
            for name in (self.partitions(table, depth) if depth else folders)
            if name not in retire
        ]

    def publish(
        self, table: str, rows: DataFrame | Output, **properties: Any
    ) -> DataFrame:
        """Overwrite one table, record `properties` under its name, and return the committed table."""
        self.commit(replace={table: rows}, properties={table: properties})
        return self.read(table)

    def merge_small_folders(self) -> None:
        """Compact a table's latest `FOLDERS_PER_MERGE` folders into one whenever they share a compaction level.

        Calling this after each append keeps both the folder count and write amplification logarithmic.
        """
        manifest = self._current()
        for table, entry in manifest["tables"].items():
            older_folders = entry["folders"][:-FOLDERS_PER_MERGE]
            levels_key = f"{table} merges"
            candidates = entry["folders"][len(older_folders) :]
            levels = [
                *manifest["properties"].get(levels_key, []),
                *[0] * len(entry["folders"]),
            ][: len(entry["folders"])]
            if (
                len(candidates) == FOLDERS_PER_MERGE
                and levels[len(older_folders)] == levels[-1]
            ):
                df = self._read(table, {**entry, "folders": candidates}).hint(
                    "rebalance"
                )
                compacted = Output(df, entry["format"], entry.get("partition_by", ()))
                properties = {
                    levels_key: [*levels[: len(older_folders)], levels[-1] + 1]
                }
                self.commit(
                    append={table: compacted}, properties=properties, retire=candidates
                )
                self.merge_small_folders()
                return

    def _write(
        self, table: str, rows: DataFrame | Output
    ) -> tuple[str, dict[str, Any], OwnFolder]:
        output = rows if isinstance(rows, Output) else Output(rows)
        folder = Folder(self.spark, f"{self.root}/{table}").new_child("write=w")
        output.write(folder.path)
        layout = {
            "format": output.file_format,
            "partition_by": list(output.partition_by),
        }
        return (
            table,
            {
                **layout,
                "schema": output.rows.schema.simpleString(),
                "folders": [folder.name],
            },
            folder,
        )

    def _kept_folders(self) -> set[str]:
        tables = [
            item
            for manifest in self._records(RETAINED_VERSIONS)
            for item in manifest["tables"].items()
        ]
        return {path for table, entry in tables for path in self._paths(table, entry)}

    def _remove_own_retired_folders(self) -> None:
        retained = set(map(_get_write_folder, self._kept_folders()))
        for folder in self._written:
            if folder.path not in retained:
                folder.remove()
        self._written = [folder for folder in self._written if folder.path in retained]

    def retired_folders(self) -> list[str]:
        """List the folders not referenced by any of the last `RETAINED_VERSIONS` versions.

        A store instance only deletes folders that it wrote itself. Folders orphaned by earlier or interrupted runs
        are listed here for the owner to clean up while no job is writing.
        """
        table_folders = [
            Folder(self.spark, f"{self.root}/{table}")
            for table in self._current()["tables"]
        ]
        existing = {
            f"{folder.path}/{name}"
            for folder in table_folders
            for name in folder.matching("write=*")
        }
        retained = self._kept_folders()
        # For a partially retired write, list only its retired partitions.
        for write_path, depth in {
            (
                _get_write_folder(path),
                path.count("/") - _get_write_folder(path).count("/"),
            )
            for path in retained
        }:
            if depth and write_path not in retained:
                partitions = Folder(self.spark, write_path).matching(
                    "/".join(["*=*"] * depth)
                )
                existing = existing - {write_path} | {
                    f"{write_path}/{name}" for name in partitions
                }
        return sorted(existing - retained)
