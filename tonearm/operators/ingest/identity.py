"""Assign an MSID to each distinct track text and deduplicate listens."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.functions.ids import uuid_from_digest
from tonearm.functions.times import from_micros
from tonearm.operators.rows import first_by, filter_new_rows
from tonearm.operators.skew import lookup, with_group_totals, skew_safe_semi_join
from tonearm.sources.listen_table import Period, filter_by_periods
from tonearm.sources.schemas import LISTEN_KEY

TEXT_FIELDS = (
    "track_name",
    "artist_name",
    "release_name",
    "track_number",
    "duration_ms",
)
ARRIVAL_ORDER = ("created", "payload_id", "position")


def text_key() -> Column:
    """Return a case-insensitive SHA-256 digest of the five `TEXT_FIELDS`."""
    fields = ", ".join(f"lower(string({field}))" for field in TEXT_FIELDS)
    return F.expr(f"unhex(sha2(to_json(array({fields})), 256))")


def build_text_index(texts: DataFrame) -> DataFrame:
    """Build the lookup table of known track texts used by `assign_msids`."""
    return texts.select(
        text_key().alias("text_key"),
        "submitted",
        F.col("recording_msid").alias("known_msid"),
    )


def assign_msids(listens: DataFrame, text_index: DataFrame) -> DataFrame:
    """Add `known_msid`, the earliest matching ID in `text_index`, and a non-null `recording_msid`.

    New IDs are derived from the text, so they match across batches, reruns and concurrent tasks without coordination.
    """
    keyed = listens.withColumn("text_key", text_key())
    matched = skew_safe_semi_join(text_index, keyed, "text_key")
    earliest = first_by(
        matched, ["text_key"], [F.isnull("submitted"), "submitted", "known_msid"]
    )
    msid = F.coalesce("known_msid", uuid_from_digest("text_key"))
    return lookup(keyed, earliest, "text_key").select(
        *listens.columns, "known_msid", msid.alias("recording_msid")
    )


def new_texts(listens: DataFrame) -> DataFrame:
    """Return the earliest submission of each track text that has no `known_msid`."""
    unmatched = listens.filter("known_msid IS NULL").select(
        "recording_msid", *TEXT_FIELDS, *ARRIVAL_ORDER
    )
    earliest = first_by(unmatched, ["recording_msid"], ARRIVAL_ORDER)
    return earliest.selectExpr("recording_msid", *TEXT_FIELDS, "created AS submitted")


def touched_periods(batch: DataFrame) -> list[Period]:
    """Return the (min, max) `listened_at` range for each year in the batch."""
    bounds = batch.groupBy(F.year("listened_at")).agg(
        F.unix_micros(F.min("listened_at")).alias("first"),
        F.unix_micros(F.max("listened_at")).alias("last"),
    )
    return [(from_micros(row.first), from_micros(row.last)) for row in bounds.collect()]


def unseen_listens(batch: DataFrame, stored: DataFrame) -> DataFrame:
    """Return the batch's listens that are not already stored, scanning only the time ranges the batch covers."""
    return filter_new_rows(
        batch, filter_by_periods(stored, touched_periods(batch)), LISTEN_KEY
    )


def first_arrivals(listens: DataFrame) -> DataFrame:
    """Deduplicate listens on `LISTEN_KEY`, keeping the earliest arrival."""
    return first_by(listens, LISTEN_KEY, ARRIVAL_ORDER)


def with_originals(texts: DataFrame) -> DataFrame:
    """Add `original_msid`, the earliest ID among texts with identical `TEXT_FIELDS` (case-sensitive)."""
    fields = ", ".join(f"string({field})" for field in TEXT_FIELDS)
    keyed = texts.withColumn(
        "exact_key",
        F.expr(f"coalesce(unhex(sha2(to_json(array({fields})), 256)), X'')"),
    )
    sort_key = F.struct(
        F.isnull("submitted").alias("undated"), "submitted", "recording_msid"
    )
    with_original = with_group_totals(
        keyed, ["exact_key"], ["recording_msid"], {"original": sort_key}, F.min
    )
    return with_original.select(
        *texts.columns, F.col("original.recording_msid").alias("original_msid")
    )


def follow_redirects(df: DataFrame, redirects: DataFrame, msid_col: str) -> DataFrame:
    """Replace each redirected ID in `msid_col` with its `original_msid`, leaving other IDs unchanged."""
    targets = redirects.select(
        F.col("recording_msid").alias(msid_col), F.col("original_msid").alias("_target")
    )
    return (
        df.join(targets, msid_col, "left")
        .withColumn(msid_col, F.coalesce("_target", msid_col))
        .select(*df.columns)
    )
