"""The analytic listen table: a snapshot from a full dump, plus the incremental dumps imported since."""

import logging
from collections.abc import Callable, Iterable
from datetime import datetime, timezone
from itertools import takewhile

from py4j.protocol import Py4JJavaError
from pyspark.errors import PySparkException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm.functions.times import from_micros, sql_time, utc
from tonearm.sources import schemas
from tonearm.sources.dumps import FULL, INCREMENTAL, DumpError, DumpSeries
from tonearm.sources.formats import Output, in_folders
from tonearm.sources.listen_dumps import (
    LISTENS_TABLE,
    MONTH_PARTITION_COLUMNS,
    with_month_columns,
)
from tonearm.sources.scratch import materialize
from tonearm.sources.store import Store, Writes

log = logging.getLogger(__name__)

SNAPSHOT = "snapshot"
INCREMENTS = "increments"
REMOVALS = "removals"
_INITIAL_CUTOFF_KEY = "initial listens until"

# An inclusive (start, end) time range. None leaves that side unbounded.
Period = tuple[datetime | None, datetime | None]


def filter_by_periods(listens: DataFrame, periods: Iterable[Period]) -> DataFrame:
    """Return the listens within any of the periods, using partition pruning if they are partitioned by month."""

    def build_predicate(bound: datetime | None, operator: str) -> str:
        if bound is None:
            return "true"
        timestamp = sql_time(bound)
        month_filter = f"listen_year * 12 + listen_month {operator} year({timestamp}) * 12 + month({timestamp})"
        return f"listened_at {operator} {timestamp}" + (
            f" AND {month_filter}" if "listen_month" in listens.columns else ""
        )

    return listens.filter(
        " OR ".join(
            f"{build_predicate(start, '>=')} AND {build_predicate(end, '<=')}"
            for start, end in periods
        )
        or "false"
    )


class ListenTable:
    """Imports dumps exactly once by committing each import's rows and ledger entry atomically.

    A table without a full dump can be bootstrapped from `initial` listens, which its first write stores as dump 0.
    Initial listens that arrive later are included in reads and persisted by the next write.
    """

    def __init__(
        self,
        spark: SparkSession,
        root: str | None = None,
        initial: DataFrame | None = None,
    ):
        self.store = Store(spark, root)
        self._initial = initial

    @property
    def ledger(self) -> list[dict]:
        """The import history, oldest first, with `dump_id`, `dump_type` and `imported_at`."""
        return self.store.properties.get("ledger", [])

    def _recording(self, dump_id: int, dump_type: str) -> dict:
        entry = {
            "dump_id": dump_id,
            "dump_type": dump_type,
            "imported_at": datetime.now(timezone.utc),
        }
        return {"ledger": [*self.ledger, entry]}

    @staticmethod
    def _rows(dumps: DumpSeries, dump_id: int, dump_type: str) -> DataFrame:
        return _with_storage_columns(
            dumps.dump(dump_id, dump_type).read(LISTENS_TABLE, schemas.LISTENS), dump_id
        )

    def import_full(self, dumps: DumpSeries, dump_id: int | None = None) -> None:
        """Overwrite the table, including its increments, with a full dump (the latest by default)."""
        dump_id = dumps.newest_id(FULL) if dump_id is None else dump_id
        self._replace(self._rows(dumps, dump_id, FULL), dump_id, None)

    def _replace(
        self,
        df: DataFrame,
        dump_id: int,
        cutoff: datetime | None,
        append: Writes | None = None,
    ) -> None:
        tables = {SNAPSHOT: _partition_by_month(df), INCREMENTS: df.limit(0)}
        self.store.commit(
            tables,
            append,
            {**self._recording(dump_id, FULL), _INITIAL_CUTOFF_KEY: cutoff},
        )

    def _new_arrivals(self) -> DataFrame | None:
        cutoff = self.store.properties.get(_INITIAL_CUTOFF_KEY)
        if cutoff is None or self._initial is None:
            return None
        return _with_storage_columns(
            self._initial.filter(F.col("created") > datetime.fromisoformat(cutoff)), 0
        )

    def store_initial(self) -> None:
        """Persist any initial listens that have not been stored yet."""
        if not self.store.version:
            self._replace(
                _with_storage_columns(self._initial, 0),
                0,
                _get_latest_arrival_time(self._initial),
            )
        elif (
            new_listens := self._new_arrivals()
        ) is not None and not new_listens.isEmpty():
            self.store.commit(
                None,
                {SNAPSHOT: _partition_by_month(new_listens)},
                {_INITIAL_CUTOFF_KEY: _get_latest_arrival_time(new_listens)},
            )

    def lacks(self, dump_id: int) -> bool:
        """Return whether an incremental dump is newer than the snapshot and has not been applied to it."""
        ledger = self.ledger
        if not ledger:
            raise DumpError("Import a full dump first.")
        applied_ids = [
            entry["dump_id"]
            for entry in takewhile(
                lambda entry: entry["dump_type"] != FULL, reversed(ledger)
            )
        ]
        return (
            dump_id > ledger[-len(applied_ids) - 1]["dump_id"]
            and dump_id not in applied_ids
        )

    def import_increment(self, dumps: DumpSeries, dump_id: int) -> None:
        """Append an incremental dump unless the table already covers it."""
        if self.lacks(dump_id):
            df = self._rows(dumps, dump_id, INCREMENTAL)
            self.store.commit(
                append={INCREMENTS: df},
                properties=self._recording(dump_id, INCREMENTAL),
            )

    def import_missing_increments(self, dumps: DumpSeries) -> dict[int, str]:
        """Append all missing incremental dumps. Skip unreadable ones and return their errors by dump ID."""
        failures = {}
        for dump_id in filter(self.lacks, dumps.ids(INCREMENTAL)):
            try:
                self.import_increment(dumps, dump_id)
            except (DumpError, PySparkException, Py4JJavaError) as error:
                failures[dump_id] = str(error)
                log.error("Increment %d was not imported: %s", dump_id, error)
        return failures

    def scan(
        self, start: datetime | None = None, end: datetime | None = None
    ) -> DataFrame:
        """Return the listens with `start <= listened_at <= end`, pruning month partitions outside the range."""
        df = self.store.read(SNAPSHOT).unionByName(self.store.read(INCREMENTS))
        new_listens = self._new_arrivals()
        return filter_by_periods(
            df if new_listens is None else df.unionByName(new_listens), [(start, end)]
        )

    def _month_folders(self) -> dict[str, datetime]:
        paths = self.store.partitions(SNAPSHOT, len(MONTH_PARTITION_COLUMNS))
        return {
            path: utc(*(int(part.partition("=")[2]) for part in path.split("/")[1:]))
            for path in paths
        }

    def last_month(self) -> datetime | None:
        """Return the start of the snapshot's latest month, using only its partition paths."""
        return max(self._month_folders().values(), default=None)

    def remove(self, flag_rows: Callable[[DataFrame], DataFrame], cause: str) -> None:
        """Delete the rows that `flag_rows` marks as `removed`, rewriting only the affected month partitions."""
        if self.store.version:
            self.store_initial()
        flagged = flag_rows(
            self.scan()
            if self.store.version
            else _with_storage_columns(self._initial, 0)
        )
        removed_counts = materialize(
            flagged.filter("removed")
            .groupBy("user_id", "dump_id", *MONTH_PARTITION_COLUMNS)
            .count()
        )
        audit_writes = {
            REMOVALS: removed_counts.select(
                "user_id", F.lit(cause).alias("cause"), "count"
            )
        }
        if not self.store.version:
            self._replace(
                _drop_removed_rows(flagged),
                0,
                _get_latest_arrival_time(self._initial),
                audit_writes,
            )
            return

        full_dump_id = next(
            entry["dump_id"]
            for entry in reversed(self.ledger)
            if entry["dump_type"] == FULL
        )
        affected_partitions = (
            removed_counts.select(
                F.col("dump_id") == full_dump_id, *MONTH_PARTITION_COLUMNS
            )
            .distinct()
            .collect()
        )
        if not affected_partitions and self.store.has(REMOVALS):
            return
        months = {
            utc(year, month)
            for in_snapshot, year, month in affected_partitions
            if in_snapshot
        }
        month_filter = F.expr("listen_year * 12 + listen_month").isin(
            [12 * month.year + month.month for month in months]
        )
        increments = {
            INCREMENTS: _drop_removed_rows(flag_rows(self.store.read(INCREMENTS)))
        }
        self.store.commit(
            replace=(
                {}
                if all(in_snapshot for in_snapshot, *_ in affected_partitions)
                else increments
            ),
            append={
                SNAPSHOT: _partition_by_month(
                    _drop_removed_rows(
                        flag_rows(self.store.read(SNAPSHOT).filter(month_filter))
                    )
                ),
                **audit_writes,
            },
            retire={
                path for path, month in self._month_folders().items() if month in months
            },
        )

    def removed_rows(self, cause: str) -> DataFrame:
        """Return the total number of rows deleted per user for the given cause."""
        removals = self.store.read(REMOVALS).filter(F.col("cause") == cause)
        return removals.groupBy("user_id").agg(F.sum("count").alias("removed_rows"))


def _with_storage_columns(listens: DataFrame, dump_id: int) -> DataFrame:
    return with_month_columns(
        listens.select(F.lit(dump_id).cast("long").alias("dump_id"), "*")
    )


def _get_latest_arrival_time(listens: DataFrame) -> datetime:
    return from_micros(listens.agg(F.unix_micros(F.max("created"))).first()[0] or 0)


def _partition_by_month(df: DataFrame) -> Output:
    return in_folders(df, *MONTH_PARTITION_COLUMNS, sort_by=["listened_at"])


def _drop_removed_rows(flagged: DataFrame) -> DataFrame:
    return flagged.filter("NOT removed").drop("removed")
