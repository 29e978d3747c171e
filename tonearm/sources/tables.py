"""The service's input tables, read from one folder and overlaid with the revisions committed by jobs."""

from collections.abc import Iterable, Mapping, Sequence
from datetime import datetime
from functools import cached_property

import pyarrow as pa
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonearm.session import configure
from tonearm.sources import schemas
from tonearm.sources.files import Folder
from tonearm.sources.history_corpus import parse_lines
from tonearm.sources.listen_dumps import MONTH_PARTITION_COLUMNS
from tonearm.sources.listen_table import ListenTable, Period, filter_by_periods
from tonearm.sources.store import Store, Writes

INPUT_FOLDER_KEY = "input folder"


def revised_table_name(name: str) -> str:
    """Return the name under which a store saves its revision of an input table."""
    return f"revised_{name}"


def _table_property(name: str, schema: str) -> property:
    return property(lambda tables: tables._read(name, schema))


class Tables:
    """Reads input tables from the Parquet file or folder `<folder>/<name>.parquet`, and configures the session.

    Dumps imported to `<folder>/listens` and a historical corpus imported to `<folder>/history` take precedence over
    the source files.

    A job that modifies an input table commits the revision to its own store and leaves the source files untouched.
    Callers that pass that store as `out` or `folder` then read the revision, along with any rows added to the source
    files later.
    """

    _plain_listens = _table_property("listens", schemas.LISTENS)
    history_lines = _table_property("history_lines", schemas.HISTORY_LINES)
    payloads = _table_property("payloads", schemas.PAYLOADS)
    track_texts = _table_property("track_texts", schemas.TRACK_TEXTS)
    accounts = _table_property("accounts", schemas.ACCOUNTS)
    user_actions = _table_property("user_actions", schemas.USER_ACTIONS)
    playlists = _table_property("playlists", schemas.PLAYLISTS)
    artists = _table_property("artists", schemas.ARTISTS)
    recordings = _table_property("recordings", schemas.RECORDINGS)
    releases = _table_property("releases", schemas.RELEASES)
    release_groups = _table_property("release_groups", schemas.RELEASE_GROUPS)
    areas = _table_property("areas", schemas.AREAS)

    def __init__(self, spark: SparkSession, folder: str, out: str | None = None):
        self.spark = configure(spark)
        self._named = Store(spark, str(folder))
        self._stores = [self._named]
        while (
            upstream_root := self._stores[-1].properties.get(INPUT_FOLDER_KEY)
        ) not in (None, *(s.root for s in self._stores)):
            self._stores.append(Store(spark, upstream_root))
        self.folder = self._stores[-1].root
        if out:
            self._stores.insert(0, Store(spark, out))

    def _has_files(self, name: str) -> bool:
        return Folder(self.spark, self.folder).has(f"{name}.parquet")

    def _signature(self, name: str) -> str:
        return Folder(self.spark, f"{self.folder}/{name}.parquet").signature()

    def _plain(self, name: str, schema: str) -> DataFrame:
        return self.spark.read.schema(schema).parquet(f"{self.folder}/{name}.parquet")

    def _read(self, name: str, schema: str) -> DataFrame:
        store = next(
            (store for store in self._stores if store.has(revised_table_name(name))),
            None,
        )
        if store is None:
            return self._plain(name, schema)
        revised = store.read(revised_table_name(name))
        if (
            not self._has_files(name)
            or self._signature(name) == store.properties[revised_table_name(name)]
        ):
            return revised
        covered_keys = store.read(f"covered_{name}")
        return revised.unionByName(
            self._plain(name, schema).join(
                covered_keys, covered_keys.columns, "left_anti"
            )
        )

    def revise(
        self,
        store: Store,
        name: str,
        df: DataFrame,
        replace: Writes,
        append: Writes | None = None,
    ) -> None:
        """Commit a revision of an input table atomically with other writes. The first column must be its key."""
        keys = getattr(self, name).select(df.columns[0])
        if (previous_keys := self.published(f"covered_{name}")) is not None:
            keys = keys.union(previous_keys).distinct()
        self.link(store)
        tables = {revised_table_name(name): df, f"covered_{name}": keys, **replace}
        store.commit(tables, append, {revised_table_name(name): self._signature(name)})

    def published(self, table: str) -> DataFrame | None:
        """Read the table from the first store in the lookup chain that has it, or return None."""
        return next(
            (store.read(table) for store in self._stores if store.has(table)), None
        )

    def published_beside(
        self, table: str, derived_tables: Sequence[str]
    ) -> list[DataFrame] | None:
        """Read `derived_tables` from the store that provides `table`, or return None if any are missing there."""
        store = next((store for store in self._stores if store.has(table)), None)
        return (
            list(map(store.read, derived_tables))
            if store and all(map(store.has, derived_tables))
            else None
        )

    def link(self, store: Store) -> None:
        """Record a store's upstream input folder, so that jobs can use the store in place of that folder."""
        if (
            store.root != self._named.root
            and store.properties.get(INPUT_FOLDER_KEY) != self._named.root
        ):
            store.commit(properties={INPUT_FOLDER_KEY: self._named.root})

    @cached_property
    def imported_listens(self) -> ListenTable | None:
        """The imported listen table, or None if listens are still read from the source files."""
        for root in (f"{store.root}/listens" for store in self._stores):
            if Store(self.spark, root).version:
                return ListenTable(
                    self.spark,
                    root,
                    self._plain_listens if self._has_files("listens") else None,
                )
        return None

    def listen_table(self, store: Store) -> ListenTable:
        """Return a writable listen table: the imported one, or a new one in `store` seeded from the source files."""
        self.link(store)
        return self.imported_listens or ListenTable(
            self.spark, f"{store.root}/listens", self._plain_listens
        )

    @cached_property
    def _stored_listens(self) -> DataFrame:
        return (
            self.imported_listens.scan()
            if self.imported_listens
            else self._plain_listens
        )

    @cached_property
    def listens(self) -> DataFrame:
        """A snapshot of all listens as of first access, which isolates a running job from concurrent imports."""
        return self._stored_listens.drop("dump_id", *MONTH_PARTITION_COLUMNS)

    def listens_between(
        self, start: datetime | None, end: datetime | None
    ) -> DataFrame:
        """Return the listens with `start <= listened_at <= end`, pruning month partitions of an imported table."""
        return self.listens_within([(start, end)])

    def listens_within(self, periods: Iterable[Period]) -> DataFrame:
        """Return the listens within any of the periods. See `listens_between`."""
        return filter_by_periods(self._stored_listens, periods).drop(
            "dump_id", *MONTH_PARTITION_COLUMNS
        )

    @cached_property
    def history(self) -> DataFrame:
        """The listens from the historical corpus."""
        stores = (Store(self.spark, f"{store.root}/history") for store in self._stores)
        history_store = next((store for store in stores if store.version), None)
        return (
            history_store.read("history")
            if history_store
            else parse_lines(self.history_lines)
        )


def create_literal_table(
    spark: SparkSession, schema: str, rows: Sequence[Mapping] = ()
) -> DataFrame:
    """Create a small DataFrame from Python rows, embedded in the query plan. Omitted values are null."""
    struct_type = StructType.fromDDL(schema)
    return spark.createDataFrame(
        pa.Table.from_pylist(list(rows), to_arrow_schema(struct_type)), struct_type
    )
