"""Turning other services' and older protocols' reports into listens."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonearm.functions.json_values import (
    as_integer,
    as_list,
    as_string,
    parse_digits,
    parse_object,
)
from tonearm.functions.text import null_if_empty, trimmed
from tonearm.operators.ingest.submissions import (
    MAX_DURATION_SECONDS,
    first_failed_rule,
    is_plausible_timestamp,
)
from tonearm.operators.rows import with_columns_evaluated_once, first_by
from tonearm.operators.skew import repartition_small_input

# The form keys of the scrobble and the legacy protocol for each field.
FORM_KEYS = {
    "artist_name": ("artist", "a"),
    "track_name": ("track", "t"),
    "second": ("timestamp", "i"),
    "release_name": ("album", "b"),
    "track_number": ("trackNumber", "n"),
}

_ISO_TIME_PATTERN = (
    r"\A\d{4}-\d\d-\d\d([T ]\d\d:\d\d(:\d\d(\.\d+)?)?(Z|[+-]\d\d(:?\d\d)?)?)?\z"
)
_INDEXED_KEY_PATTERN = r"\A(\w+)(?:\[(\d+)\])?\z"


def player_plays(payloads: DataFrame) -> DataFrame:
    """Listens from polls of a streaming service. Polls overlap, so each play comes from its first report."""

    def field(path: str, of: Column | str = "item") -> Column:
        return F.try_variant_get(of, f"$.{path}", "variant")

    def joined_names(path: str) -> Column:
        return F.concat_ws(
            ", ",
            F.transform(
                as_list(field(path)), lambda artist: as_string(field("name", artist))
            ),
        )

    polls = repartition_small_input(
        payloads.filter("protocol = 'player' AND user_id IS NOT NULL"), "payload_id"
    )
    items = polls.select(
        "*", F.posexplode(as_list(parse_object("body")["items"])).alias("place", "item")
    )
    played_at = F.regexp_substr(as_string(field("played_at")), F.lit(_ISO_TIME_PATTERN))
    with_seconds = F.regexp_replace(played_at, r"([T ]\d\d:\d\d)(?!:)", "$1:00")
    plays = with_columns_evaluated_once(
        items,
        listened_at=F.date_trunc("second", with_seconds.try_cast("timestamp")),
        track_id=as_string(field("track.id")),
        track_name=as_string(field("track.name")),
        artist_name=joined_names("track.artists"),
        release_name=as_string(field("track.album.name")),
        release_artist_name=joined_names("track.album.artists"),
        duration_ms=as_integer(field("track.duration_ms")),
        track_number=as_integer(field("track.track_number")).try_cast("int"),
        isrc=as_string(field("track.external_ids.isrc")),
    )
    report = ["received_at", "payload_id", "place"]
    complete = plays.drop("protocol", "body", "item").dropna(
        subset=["listened_at", "track_id", "track_name"]
    )
    return first_by(complete, ["user_id", "listened_at", "track_id"], report)


def _form_entries(payloads: DataFrame) -> DataFrame:
    """One row per entry of each decodable form, with the first value sent for each field."""
    # Decoding puts U+FFFD in place of bad UTF-8, so the ones that were really sent are set aside for the check.
    decoded = F.try_url_decode(F.regexp_replace("body", r"(?i)%EF%BF%BD|\uFFFD", "?"))
    forms = payloads.filter(
        "protocol IN ('scrobble', 'legacy') AND user_id IS NOT NULL"
    )
    pairs = (
        repartition_small_input(forms.filter(~decoded.contains("\ufffd")), "payload_id")
        .selectExpr("*", "posexplode(split(body, '&')) AS (place, pair)")
        .selectExpr("*", "split(pair, '=', 2) AS sides")
        .selectExpr(
            "*",
            "try_url_decode(sides[0]) AS key",
            "try_url_decode(coalesce(get(sides, 1), '')) AS value",
        )
    )
    index = F.regexp_extract("key", _INDEXED_KEY_PATTERN, 2)
    is_legacy = F.col("protocol") == "legacy"
    fields = pairs.withColumns(
        {
            "name": F.regexp_extract("key", _INDEXED_KEY_PATTERN, 1),
            "entry_no": F.when((index == "") & ~is_legacy, 0).otherwise(
                index.try_cast("int")
            ),
        }
    )
    is_field = {
        field: F.col("name") == F.when(is_legacy, legacy).otherwise(modern)
        for field, (modern, legacy) in FORM_KEYS.items()
    }
    return (
        fields.filter("entry_no IS NOT NULL")
        .groupBy("payload_id", "entry_no", "protocol", "user_id", "received_at")
        .agg(
            *(
                F.min_by("value", F.when(named, F.col("place"))).alias(field)
                for field, named in is_field.items()
            )
        )
        .dropna(how="all", subset=list(FORM_KEYS))
    )


def _has_artist_and_track() -> Column:
    return F.col("artist_name").rlike(r"(?U)\S") & F.col("track_name").rlike(r"(?U)\S")


def scrobbles(payloads: DataFrame) -> DataFrame:
    """Listens from URL-encoded forms. A scrobble form is all or nothing; a legacy one is read up to its first flaw."""
    entries = _form_entries(payloads).withColumn("second", parse_digits("second"))
    timely = is_plausible_timestamp(F.col("second"))
    # A window holds the entries of one form, which came from a single row.
    in_order = Window.partitionBy("payload_id").orderBy("entry_no")
    whole_form = in_order.rowsBetween(
        Window.unboundedPreceding, Window.unboundedFollowing
    )

    all_sound = F.bool_and((timely & _has_artist_and_track()).eqNullSafe(True)).over(
        whole_form
    )
    present = F.expr(
        "artist_name IS NOT NULL AND track_name IS NOT NULL AND release_name IS NOT NULL"
    )
    sound_so_far = F.count_if(timely & present).over(in_order) - 1 == F.col("entry_no")
    taken = entries.withColumn(
        "taken",
        F.when(F.col("protocol") == "legacy", sound_so_far).otherwise(all_sound),
    )
    return taken.filter("taken").select(
        "payload_id",
        "entry_no",
        "user_id",
        "received_at",
        F.timestamp_seconds("second").alias("listened_at"),
        "artist_name",
        "track_name",
        *(null_if_empty(name).alias(name) for name in ("release_name", "track_number")),
    )


def converted_listens(payloads: DataFrame) -> DataFrame:
    """Plays and scrobbles in the columns of submitted listens, with a `reject_reason` if they break the same rules."""
    plays = player_plays(payloads).withColumns(
        {
            "position": F.col("place"),
            "track_number": F.nullifzero("track_number").cast("string"),
            "additional_info": F.to_json(
                F.struct("track_id", "isrc", "release_artist_name", "duration_ms")
            ),
        }
    )
    entries = scrobbles(payloads).withColumnRenamed("entry_no", "position")
    names = ("track_name", "artist_name", "release_name")
    all_text = F.concat_ws(
        " ", *names, "track_number", "track_id", "isrc", "release_artist_name"
    )
    rules = {
        "time": is_plausible_timestamp(F.unix_seconds("listened_at")),
        "name": _has_artist_and_track(),
        "duration": F.isnull("duration_ms")
        | F.col("duration_ms").between(1, MAX_DURATION_SECONDS * 1000),
        "nul": ~all_text.contains("\0"),
    }
    return plays.unionByName(entries, allowMissingColumns=True).select(
        "payload_id",
        "position",
        "user_id",
        "listened_at",
        F.col("received_at").alias("created"),
        *(null_if_empty(trimmed(name)).alias(name) for name in names),
        "track_number",
        "duration_ms",
        F.array().cast("array<string>").alias("artist_mbids"),
        "additional_info",
        first_failed_rule(rules).alias("reject_reason"),
    )
