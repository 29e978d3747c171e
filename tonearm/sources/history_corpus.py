"""Reader for an external corpus of listening history, stored as one headerless TSV file per user.

Each line contains epoch seconds, comma-separated artist IDs, a release ID and a recording ID.
"""

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F


def read_lines(spark: SparkSession, path: str) -> DataFrame:
    """Recursively read plain or compressed text files under `path` into `file_name` and `line` columns."""
    lines = spark.read.option("recursiveFileLookup", "true").text(path)
    return lines.selectExpr(
        "url_decode(replace(_metadata.file_path, '+', '%2B')) AS file_name",
        "value AS line",
    )


def _with_fields(lines: DataFrame) -> DataFrame:
    # explode() blocks predicate pushdown, so each line is split once however many filters reference its fields.
    return lines.withColumn("fields", F.explode(F.array(F.split("line", "\t"))))


def _is_valid_line() -> Column:
    return (F.size("fields") == 4) & F.get("fields", 0).rlike(r"\A[0-9]{1,10}\z")


def parse_lines(lines: DataFrame) -> DataFrame:
    """Parse each valid line into a listen. `user_id` comes from the file name, and empty fields become null."""
    return (
        _with_fields(lines)
        .filter(_is_valid_line())
        .selectExpr(
            "substring_index(substring_index(file_name, '/', -1), '.', 1) AS user_id",
            "timestamp_seconds(try_cast(get(fields, 0) AS bigint)) AS listened_at",
            "split(nullif(get(fields, 1), ''), ',') AS artist_credit_mbids",
            "nullif(get(fields, 2), '') AS release_mbid",
            "nullif(get(fields, 3), '') AS recording_mbid",
        )
    )


def bad_lines(lines: DataFrame) -> DataFrame:
    """Return the malformed lines that `parse_lines` drops."""
    return _with_fields(lines).filter(~_is_valid_line()).drop("fields")
