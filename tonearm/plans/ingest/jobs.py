"""Ingestion jobs for all submission protocols."""

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from tonearm.operators.ingest import converters, extra_data, identity, submissions
from tonearm.plans.ingest.listen_store import TEXTS, ListenStore
from tonearm.sources.scratch import materialize
from tonearm.sources.store import Store
from tonearm.sources.tables import Tables

LATEST_PLAYS = "latest_plays"


def _validate_submitted_listens(tables: Tables) -> DataFrame:
    return submissions.judge_listens(submissions.open_envelopes(tables.payloads))


def parse_submissions(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Validate the envelope of each JSON submission and publish the results, including rejected bodies."""
    results = submissions.open_envelopes(Tables(spark, data_dir).payloads).selectExpr(
        "payload_id",
        "user_id",
        "reject_reason",
        "listen_type",
        "array_size(elements) AS listen_count",
        "if(reject_reason IS NULL, NULL, body) AS rejected_body",
    )
    return Store(spark, out).publish("envelope_verdicts", results).drop("rejected_body")


def validate_listens(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Find the first rule each submitted listen fails and publish the results, including rejected listens."""
    results = submissions.listen_verdicts(
        _validate_submitted_listens(Tables(spark, data_dir))
    )
    return Store(spark, out).publish("listen_verdicts", results).drop("rejected_listen")


def assign_msids(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Assign each valid submitted listen the MSID of its track text, and register new texts."""
    tables = Tables(spark, data_dir, out)
    listen_store = ListenStore(tables, out)
    listens, _ = listen_store.identify(tables.payloads)
    listen_store.store.commit(append={TEXTS: listen_store.unregistered_texts(listens)})
    return listens.select(
        "payload_id", "position", *identity.TEXT_FIELDS, "known_msid", "recording_msid"
    )


def ingest_listens(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Validate submissions, assign MSIDs and store new listens. Return all listens added to the store so far."""
    tables = Tables(spark, data_dir, out)
    listen_store = ListenStore(tables, out)
    listen_store.commit(listen_store.examine(tables.payloads))
    return listen_store.receipts()


def ingest_all_protocols(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Like `ingest_listens`, but also ingest polled plays and scrobbles, writing invalid ones to `rejected_listens`.

    Records of the same play are deduplicated only if their timestamp, names, track number and duration all match.
    """
    tables = Tables(spark, data_dir, out)
    listen_store = ListenStore(tables, out, all_protocols=True)
    listen_store.commit(listen_store.examine(tables.payloads))
    return listen_store.receipts()


def flatten_additional_info(spark: SparkSession, data_dir: str) -> DataFrame:
    """Flatten the free-form nested metadata of valid submitted listens into one typed row per dotted key."""
    return extra_data.flatten_additional_info(
        _validate_submitted_listens(Tables(spark, data_dir))
    )


def convert_player_plays(
    spark: SparkSession, data_dir: str, out: str | None = None
) -> DataFrame:
    """Convert polled plays to listens and store each user's latest play time as the watermark for the next poll."""
    store = Store(spark, out)
    plays = converters.player_plays(Tables(spark, data_dir).payloads)
    plays = materialize(plays.drop("received_at", "payload_id", "place"))
    play_times = plays.selectExpr("user_id", "listened_at AS latest_listened_at")
    if store.has(LATEST_PLAYS):
        play_times = play_times.unionByName(store.read(LATEST_PLAYS))
    watermarks = play_times.groupBy("user_id").agg(
        F.max("latest_listened_at").alias("latest_listened_at")
    )
    return plays.join(store.publish(LATEST_PLAYS, watermarks), "user_id")


def convert_scrobbles(spark: SparkSession, data_dir: str) -> DataFrame:
    """Convert the indexed form fields of the two legacy submission protocols to listens."""
    return converters.scrobbles(Tables(spark, data_dir).payloads).drop("received_at")
