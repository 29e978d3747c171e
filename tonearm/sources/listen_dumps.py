"""Listen dump formats: Parquet for analytics and JSON Lines for public exports."""

from datetime import datetime

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.functions.times import in_time_range
from tonearm.sources.dumps import FULL, Dump
from tonearm.sources.formats import JSON_LINES, Output, in_folders

LISTENS_TABLE = "listens"
MONTH_PARTITION_COLUMNS = ("listen_year", "listen_month")

# A compressed listen takes about 100 bytes once names and IDs no longer fit Parquet's dictionary encoding.
LISTENS_PER_FILE = 128 * 2**20 // 100

_JSON_LINE_SCHEMA = """user_id bigint, user_name string, listened_at bigint, timestamp bigint, ts_since_epoch bigint,
           recording_msid string, track_metadata struct<artist_name:string,track_name:string,release_name:string>"""


def with_month_columns(listens: DataFrame) -> DataFrame:
    """Add the UTC year and month of `listened_at` as partition columns."""
    return listens.withColumns(
        dict(
            zip(
                MONTH_PARTITION_COLUMNS, (F.year("listened_at"), F.month("listened_at"))
            )
        )
    )


def _filter_dump_range(
    listens: DataFrame, dump_type: str, after: datetime | None, until: datetime | None
) -> DataFrame:
    """Filter full dumps by event time, and incremental dumps by ingestion time to capture late-arriving listens."""
    return listens.filter(
        in_time_range("listened_at" if dump_type == FULL else "created", after, until)
    )


def write_analytic_dump(
    listens: DataFrame,
    dump: Dump,
    dump_type: str,
    after: datetime | None = None,
    until: datetime | None = None,
) -> Dump:
    """Write the listens in `(after, until]` as Parquet files of about 128 MB, ordered by event time."""
    sorted_listens = _filter_dump_range(listens, dump_type, after, until).orderBy(
        "listened_at", "user_id"
    )
    return dump.write(
        {LISTENS_TABLE: Output(sorted_listens, rows_per_file=LISTENS_PER_FILE)},
        after=after,
        until=until,
    )


def write_public_dump(
    listens: DataFrame,
    accounts: DataFrame,
    dump: Dump,
    dump_type: str,
    after: datetime | None = None,
    until: datetime | None = None,
) -> Dump:
    """Write existing users' listens in `(after, until]` as JSON Lines, partitioned by year and month."""
    joined = _filter_dump_range(listens, dump_type, after, until).join(
        accounts.select("user_id", "user_name"), "user_id"
    )
    records = with_month_columns(joined).selectExpr(
        "user_id",
        "user_name",
        "unix_seconds(listened_at) AS timestamp",
        "recording_msid",
        "struct(artist_name, recording_name AS track_name, release_name) AS track_metadata",
        *MONTH_PARTITION_COLUMNS,
    )
    return dump.write(
        {
            LISTENS_TABLE: in_folders(
                records, *MONTH_PARTITION_COLUMNS, file_format=JSON_LINES
            )
        },
        after=after,
        until=until,
    )


def read_public_dump(dump: Dump) -> DataFrame:
    """Read listens from a JSON Lines dump, coalescing the three supported timestamp fields into `listened_at`."""
    return dump.read(LISTENS_TABLE, _JSON_LINE_SCHEMA).selectExpr(
        "user_id",
        "user_name",
        "timestamp_seconds(coalesce(listened_at, timestamp, ts_since_epoch)) AS listened_at",
        "recording_msid",
        "track_metadata.*",
    )
