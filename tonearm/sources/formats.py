"""File formats and the read/write options needed for lossless round trips."""

from collections.abc import Sequence
from dataclasses import dataclass

from pyspark.sql import DataFrame, DataFrameReader, SparkSession
from pyspark.sql.types import StructType

from tonearm.session import releasing_shuffles

PARQUET = "parquet"
JSON_LINES = "json"
CSV = "csv"

_TIMESTAMP_OPTIONS = {"timestampFormat": "yyyy-MM-dd'T'HH:mm:ss.SSSSSSXXX"}
_CSV_DIALECT = {"header": "true", "escape": '"', "lineSep": "\n"}
_WRITE_OPTIONS = {
    PARQUET: {},
    JSON_LINES: {**_TIMESTAMP_OPTIONS, "ignoreNullFields": "false"},
    CSV: {
        **_TIMESTAMP_OPTIONS,
        **_CSV_DIALECT,
        "quoteAll": "true",
        "ignoreLeadingWhiteSpace": "false",
        "ignoreTrailingWhiteSpace": "false",
        # Values may contain newlines, so files are not splittable. Keep them small to preserve read parallelism.
        "maxRecordsPerFile": "500000",
    },
}
_READ_OPTIONS = {
    PARQUET: {},
    JSON_LINES: {"mode": "FAILFAST"},
    CSV: {**_CSV_DIALECT, "mode": "FAILFAST", "multiLine": "true"},
}


@dataclass(frozen=True)
class Output:
    """A DataFrame with its output format, partitioning and write options."""

    rows: DataFrame
    file_format: str = PARQUET
    partition_by: Sequence[str] = ()
    rows_per_file: int | None = None
    compression: str | None = None

    def write(self, path: str) -> None:
        """Write the DataFrame to `path`, which must not already exist."""
        writer = self.rows.write.format(self.file_format).options(
            **_WRITE_OPTIONS[self.file_format]
        )
        if self.rows_per_file:
            writer = writer.option("maxRecordsPerFile", self.rows_per_file)
        if self.compression:
            writer = writer.option("compression", self.compression)
        with releasing_shuffles(self.rows.sparkSession):
            writer.partitionBy(*self.partition_by).save(path)


def in_folders(
    df: DataFrame,
    *columns: str,
    file_format: str = PARQUET,
    sort_by: Sequence[str] = ()
) -> Output:
    """Partition output by `columns`, rebalanced so small partitions get one file and large ones span several tasks."""
    return Output(
        df.hint("rebalance", *columns).sortWithinPartitions(*columns, *sort_by),
        file_format,
        columns,
    )


def create_reader(
    spark: SparkSession, file_format: str, schema: StructType | str
) -> DataFrameReader:
    """Create a reader for files written by `Output`. Malformed records fail the read instead of becoming nulls."""
    return (
        spark.read.format(file_format)
        .options(**_READ_OPTIONS[file_format])
        .schema(schema)
    )
