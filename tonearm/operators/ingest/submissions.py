"""Validate JSON submissions: first the envelope, then each listen. Each payload is validated within a single row."""

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.functions.ids import is_uuid
from tonearm.functions.json_values import (
    as_integer_or_digits,
    as_list,
    as_object,
    as_string,
    is_blank,
    parse_object,
)
from tonearm.functions.lists import or_empty
from tonearm.functions.text import null_if_empty, trimmed
from tonearm.functions.times import DAY_SECONDS
from tonearm.operators.rows import with_columns_evaluated_once
from tonearm.operators.skew import repartition_small_input

# Limits of the submission protocol.
LISTEN_TYPES = ("single", "import", "playing_now")
MAX_LISTENS = 1000
MAX_LISTEN_BYTES = 10_240
MIN_EPOCH_SECONDS = 1_033_430_400
CLOCK_SKEW_SECONDS = 3600
MAX_TAGS = 50
MAX_TAG_LENGTH = 64
MAX_DURATION_SECONDS = 24 * DAY_SECONDS
ID_KEYS = ("recording_mbid", "release_mbid", "release_group_mbid", "track_mbid")
ID_LIST_KEYS = ("artist_mbids", "work_mbids")


def first_failed_rule(rules: dict[str, Column]) -> Column:
    """Return the name of the first failed rule, or null if all pass. A rule that evaluates to null fails."""
    return F.coalesce(
        *(
            F.when(~condition.eqNullSafe(True), name)
            for name, condition in rules.items()
        )
    )


def is_plausible_timestamp(epoch_seconds: Column) -> Column:
    """Check that a timestamp lies between the protocol minimum and `received_at`, allowing for clock skew."""
    return (epoch_seconds >= MIN_EPOCH_SECONDS) & (
        epoch_seconds < F.unix_seconds("received_at") + CLOCK_SKEW_SECONDS
    )


def open_envelopes(payloads: DataFrame) -> DataFrame:
    """Parse native payloads, setting `listen_type` and JSON `elements` if valid and `reject_reason` otherwise."""
    native = repartition_small_input(
        payloads.filter("protocol = 'native'"), "payload_id"
    )
    within_size_limit = F.octet_length("body") <= MAX_LISTENS * MAX_LISTEN_BYTES
    document = F.col("document")
    parsed = with_columns_evaluated_once(
        native, document=F.when(within_size_limit, parse_object("body"))
    )
    envelopes = with_columns_evaluated_once(
        parsed,
        listen_type=as_string(document["listen_type"]),
        elements=as_list(document["payload"]),
    )
    reason = first_failed_rule(
        {
            "no_user": F.isnotnull("user_id"),
            "too_large": within_size_limit,
            "bad_json": document.isNotNull(),
            "bad_payload": F.expr("array_size(elements) > 0"),
            "too_many": F.expr(f"array_size(elements) <= {MAX_LISTENS}"),
            "oversized": F.expr(
                f"octet_length(body) <= {MAX_LISTEN_BYTES}L * array_size(elements)"
            ),
            "bad_type": F.col("listen_type").isin(*LISTEN_TYPES),
            "not_single": F.expr("listen_type = 'import' OR array_size(elements) = 1"),
        }
    )
    return envelopes.withColumn("reject_reason", reason).selectExpr(
        *payloads.columns,
        "reject_reason",
        "if(reject_reason IS NULL, listen_type, NULL) AS listen_type",
        "if(reject_reason IS NULL, elements, NULL) AS elements",
    )


def _unpack_listen(element: Column) -> Column:
    fields = as_object(element)
    track = as_object(F.try_variant_get(element, "$.track_metadata", "variant"))
    info = as_object(
        F.try_variant_get(element, "$.track_metadata.additional_info", "variant")
    )
    return F.struct(fields.alias("fields"), track.alias("track"), info.alias("info"))


def _has_valid_structure(fields: Column, track: Column, info: Column) -> Column:
    extra_keys = F.array_except(
        F.map_keys(fields), F.lit(["track_metadata", "listened_at"])
    )
    return (
        (F.array_size(extra_keys) == 0)
        & track.isNotNull()
        & (track["additional_info"].isNull() | info.isNotNull())
    )


def _has_valid_timestamp(fields: Column) -> Column:
    timestamp = fields["listened_at"]
    is_playing_now = F.col("listen_type") == "playing_now"
    return F.when(is_playing_now, timestamp.isNull()).otherwise(
        is_plausible_timestamp(as_integer_or_digits(timestamp))
    )


def _has_names(track: Column) -> Column:
    def has_text(key: str) -> Column:
        return as_string(track[key]).rlike(r"(?U)\S")

    return (
        has_text("track_name")
        & has_text("artist_name")
        & (track["release_name"].isNull() | has_text("release_name"))
    )


def _has_right_tags(info: Column) -> Column:
    tags = as_list(info["tags"])
    within_length_limit = F.forall(
        tags, lambda tag: F.length(as_string(tag)) <= MAX_TAG_LENGTH
    )
    return info["tags"].isNull() | (
        (F.array_size(tags) <= MAX_TAGS) & within_length_limit
    )


def _has_valid_duration(info: Column) -> Column:
    seconds = info["duration"]
    milliseconds = info["duration_ms"]
    return (
        F.when(seconds.isNull() & milliseconds.isNull(), True)
        .when(
            milliseconds.isNull(),
            as_integer_or_digits(seconds).between(1, MAX_DURATION_SECONDS),
        )
        .when(
            seconds.isNull(),
            as_integer_or_digits(milliseconds).between(1, MAX_DURATION_SECONDS * 1000),
        )
    )


def _has_right_ids(info: Column) -> Column:
    id_arrays = (
        F.when(is_blank(info[key]), F.array()).otherwise(as_list(info[key]))
        for key in ID_LIST_KEYS
    )
    ids = F.concat(F.array(*(info[key] for key in ID_KEYS)), *id_arrays)
    return F.forall(ids, lambda value: is_blank(value) | is_uuid(as_string(value)))


def _has_nul(value: Column) -> Column:
    """Check whether any string value contains U+0000, at any nesting depth. Keys are ignored."""
    stripped_json = F.regexp_replace(F.to_json(value), r'\\[\\"]', "")
    return stripped_json.rlike(r'\\u0000[^"]*+"(?!:)')


def _listen_reject_reason(listen: Column) -> Column:
    fields = listen["fields"]
    track = listen["track"]
    info = listen["info"]
    return first_failed_rule(
        {
            "shape": _has_valid_structure(fields, track, info),
            "time": _has_valid_timestamp(fields),
            "name": _has_names(track),
            "tags": _has_right_tags(info),
            "duration": _has_valid_duration(info),
            "mbid": _has_right_ids(info),
            "nul": ~(F.col("mentions_nul") & _has_nul(fields["track_metadata"])),
        }
    )


def judge_listens(envelopes: DataFrame) -> DataFrame:
    """Validate listens, adding the unpacked `listens`, each one's first failed rule in `reasons`, and `payload_ok`."""
    unpacked = with_columns_evaluated_once(
        envelopes,
        listens=F.transform("elements", _unpack_listen),
        mentions_nul=F.col("body").contains(r"\u0000"),
    )
    validated = with_columns_evaluated_once(
        unpacked, reasons=F.transform("listens", _listen_reject_reason)
    )
    payload_ok = F.expr("reject_reason IS NULL AND array_max(reasons) IS NULL")
    return validated.drop("mentions_nul").withColumn("payload_ok", payload_ok)


def listen_verdicts(validated: DataFrame) -> DataFrame:
    """Return one row per listen in each valid envelope, with its `reject_reason` and the `payload_ok` flag."""
    explode_sql = "posexplode(arrays_zip(elements, reasons)) AS (position, listen)"
    return validated.selectExpr("payload_id", "payload_ok", explode_sql).selectExpr(
        "payload_id",
        "position",
        "listen.reasons AS reject_reason",
        "payload_ok",
        "if(listen.reasons IS NULL, NULL, to_json(listen.elements)) AS rejected_listen",
    )


def outcomes(validated: DataFrame) -> DataFrame:
    """Return typed, trimmed listens for valid payloads and a `rejection` for each invalid one, in a single pass."""
    rejection_sql = """if(payload_ok, NULL, struct(
        payload_id, user_id, received_at, coalesce(reject_reason, array_compact(reasons)[0]) AS reject_reason,
        reasons AS listen_reasons, body)) AS rejection"""
    fields, track, info = (
        F.col(f"listen.{part}") for part in ("fields", "track", "info")
    )
    track_number = info["track_number"]
    is_zero = (F.to_json(track_number).try_cast("double") == 0).eqNullSafe(True)
    artist_ids = F.transform(
        as_list(info["artist_mbids"]), lambda value: null_if_empty(as_string(value))
    )
    duration_ms = F.coalesce(
        as_integer_or_digits(info["duration"]) * 1000,
        as_integer_or_digits(info["duration_ms"]),
    )
    return (
        validated.selectExpr("*", rejection_sql)
        .selectExpr(
            "*", "posexplode_outer(if(payload_ok, listens, NULL)) AS (position, listen)"
        )
        .select(
            "rejection",
            "payload_id",
            "position",
            "user_id",
            "listen_type",
            F.timestamp_seconds(as_integer_or_digits(fields["listened_at"])).alias(
                "listened_at"
            ),
            F.col("received_at").alias("created"),
            *(
                trimmed(as_string(track[name])).alias(name)
                for name in ("track_name", "artist_name", "release_name")
            ),
            F.when(~is_zero, null_if_empty(track_number.try_cast("string"))).alias(
                "track_number"
            ),
            duration_ms.alias("duration_ms"),
            *(
                null_if_empty(as_string(info[name])).alias(name)
                for name in ("recording_mbid", "release_mbid")
            ),
            or_empty(F.array_compact(artist_ids)).alias("artist_mbids"),
            F.to_json(track["additional_info"]).alias("additional_info"),
        )
    )


def get_accepted_listens(payload_outcomes: DataFrame) -> DataFrame:
    """Return the accepted listens from `outcomes`, including playing-now updates."""
    return payload_outcomes.filter("position IS NOT NULL").drop("rejection")


def rejections(payload_outcomes: DataFrame) -> DataFrame:
    """Return the rejected payloads with their body and the envelope-level or per-listen reject reasons."""
    return payload_outcomes.filter("position IS NULL").select("rejection.*")
