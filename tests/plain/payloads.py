"""Reference implementations for parsing and validating listen submissions and other payloads."""

import json
import re
from datetime import datetime, timedelta, timezone
from itertools import count
from urllib.parse import parse_qsl


def filter_and_sort_payloads(payloads: list[dict], *protocols: str) -> list[dict]:
    filtered = (payload for payload in payloads if payload["protocol"] in protocols)
    return sorted(
        filtered, key=lambda payload: (payload["received_at"], payload["payload_id"])
    )


def parse_json_object(body: str) -> dict | None:
    def deduplicate_keys_keep_last(pairs):
        fields = {}
        for key, value in pairs:
            fields.pop(key, None)
            fields[key] = value
        return fields

    try:
        return typed_or_none(
            json.loads(
                body, parse_constant=int, object_pairs_hook=deduplicate_keys_keep_last
            ),
            dict,
        )
    except (ValueError, RecursionError):
        return None


def typed_or_none(value, expected_type):
    return value if type(value) is expected_type else None


def get_nested(value, expected_type, *path):
    for key in path:
        value = (typed_or_none(value, dict) or {}).get(key)
    return typed_or_none(value, expected_type)


def parse_integer(value) -> int | None:
    return (
        int(value)
        if type(value) is str and re.fullmatch("[0-9]+", value)
        else typed_or_none(value, int)
    )


def is_uuid(value) -> bool:
    digits = (
        (typed_or_none(value, str) or "")
        .removeprefix("urn:uuid:")
        .strip("{}")
        .replace("-", "")
    )
    return bool(re.fullmatch("[0-9a-fA-F]{32}", digits))


def parse_listened_at(value, payload: dict) -> datetime | None:
    epoch_seconds = parse_integer(value) or 0
    in_range = (
        1033430400 <= epoch_seconds < int(payload["received_at"].timestamp()) + 3600
    )
    return datetime.fromtimestamp(epoch_seconds, timezone.utc) if in_range else None


def get_envelope_error(payload: dict) -> str | None:
    size_bytes = len(payload["body"].encode())
    document = parse_json_object(payload["body"])
    elements = get_nested(document, list, "payload") or []
    listen_type = get_nested(document, str, "listen_type")
    error_checks = {
        "no_user": payload["user_id"] is None,
        "too_large": size_bytes > 10_240_000,
        "bad_json": document is None,
        "bad_payload": not elements,
        "too_many": len(elements) > 1000,
        "oversized": size_bytes > 10_240 * len(elements),
        "bad_type": listen_type not in ("single", "import", "playing_now"),
        "not_single": listen_type != "import" and len(elements) > 1,
    }
    return next((error for error, failed in error_checks.items() if failed), None)


def iter_strings(value):
    if isinstance(value, str):
        yield value
    elif isinstance(value, (list, dict)):
        for item in value.values() if isinstance(value, dict) else value:
            yield from iter_strings(item)


def get_listen_error(element, listen_type: str, payload: dict) -> str | None:
    track = get_nested(element, dict, "track_metadata")
    if track is None or set(element) - {"track_metadata", "listened_at"}:
        return "shape"
    info = track.get("additional_info", {})
    if type(info) is not dict:
        return "shape"
    names = [
        track.get("track_name"),
        track.get("artist_name"),
        track.get("release_name", "absent"),
    ]
    tags = info.get("tags", [])
    durations = [
        (info[key], 24 * 86400 * scale)
        for key, scale in (("duration", 1), ("duration_ms", 1000))
        if key in info
    ]
    mbids = [
        info.get(f"{entity}_mbid")
        for entity in ("recording", "release", "release_group", "track")
    ]
    mbids += [*(info.get("artist_mbids") or []), *(info.get("work_mbids") or [])]
    error_checks = {
        "time": (
            "listened_at" in element
            if listen_type == "playing_now"
            else not parse_listened_at(element.get("listened_at"), payload)
        ),
        "name": not all((typed_or_none(name, str) or "").strip() for name in names),
        "tags": type(tags) is not list
        or len(tags) > 50
        or any(type(tag) is not str or len(tag) > 64 for tag in tags),
        "duration": len(durations) > 1
        or any(
            not 0 < (parse_integer(value) or 0) <= limit for value, limit in durations
        ),
        "mbid": any(value not in (None, "") and not is_uuid(value) for value in mbids),
        "nul": any("\0" in text for text in iter_strings(element)),
    }
    return next((error for error, failed in error_checks.items() if failed), None)


def validate_payloads(payloads: list[dict]):
    """Yield (payload, listen type, elements, per-element errors) for each native payload with a valid envelope."""
    for payload in filter_and_sort_payloads(payloads, "native"):
        if get_envelope_error(payload) is None:
            document = parse_json_object(payload["body"])
            listen_type, elements = document["listen_type"], document["payload"]
            yield payload, listen_type, elements, [
                get_listen_error(element, listen_type, payload) for element in elements
            ]


def valid_listens(payloads: list[dict]):
    for payload, listen_type, elements, errors in validate_payloads(payloads):
        for position, element in enumerate([] if any(errors) else elements):
            track = element["track_metadata"]
            info = track.get("additional_info", {})
            yield {
                "payload_id": payload["payload_id"],
                "position": position,
                "user_id": payload["user_id"],
                "kind": listen_type,
                "listened_at": parse_listened_at(element.get("listened_at"), payload),
                "created": payload["received_at"],
                **{
                    name: track.get(name, "").strip() or None
                    for name in ("track_name", "artist_name", "release_name")
                },
                "track_number": (
                    str(info["track_number"]) if info.get("track_number") else None
                ),
                "duration_ms": int(info.get("duration", 0)) * 1000
                or parse_integer(info.get("duration_ms")),
                "info": info,
            }


def build_text_key(row: dict) -> tuple:
    fields = (
        "track_name",
        "artist_name",
        "release_name",
        "track_number",
        "duration_ms",
    )
    return tuple(
        None if row[field] is None else str(row[field]).lower() for field in fields
    )


def identified_listens(payloads: list[dict], track_texts: list[dict]) -> list[dict]:
    msid_by_key = {}
    for text in sorted(
        track_texts,
        key=lambda text: (
            text["submitted"] is None,
            text["submitted"] or 0,
            text["recording_msid"],
        ),
    ):
        msid_by_key.setdefault(build_text_key(text), text["recording_msid"])
    listens = (
        listen for listen in valid_listens(payloads) if listen["kind"] != "playing_now"
    )
    return [
        {**listen, "known_msid": msid_by_key.get(build_text_key(listen))}
        for listen in listens
    ]


def new_listens(
    payloads: list[dict], track_texts: list[dict], stored_listens: list[dict]
) -> list[dict]:
    seen = {
        (row["user_id"], row["listened_at"], row["recording_msid"])
        for row in stored_listens
    }
    deduplicated = []
    for listen in identified_listens(payloads, track_texts):
        dedup_key = (
            listen["user_id"],
            listen["listened_at"],
            listen["known_msid"] or build_text_key(listen),
        )
        if dedup_key not in seen:
            seen.add(dedup_key)
            deduplicated.append(listen)
    return deduplicated


def leaves(fields: dict, prefix: str = "") -> dict:
    flattened = {}
    for key, value in fields.items():
        flattened.update(
            leaves(value, f"{prefix}{key}.")
            if type(value) is dict
            else {prefix + key: value}
        )
    return flattened


def playing_now(payloads: list[dict], now: datetime) -> list[dict]:
    latest_by_user, accepted = {}, []
    for update in valid_listens(payloads):
        track = {
            name: update[name] for name in ("user_id", "track_name", "artist_name")
        }
        previous = latest_by_user.get(update["user_id"])
        is_duplicate = (
            previous
            and track.items() <= previous.items()
            and previous["expires_at"] > update["created"]
        )
        if update["kind"] == "playing_now" and not is_duplicate:
            expires_at = update["created"] + timedelta(
                seconds=(update["duration_ms"] or 600_000) // 1000
            )
            accepted.append(
                {
                    **track,
                    "payload_id": update["payload_id"],
                    "started_at": update["created"],
                    "expires_at": expires_at,
                }
            )
            latest_by_user[update["user_id"]] = accepted[-1]
    return [
        {
            **row,
            "is_live": latest_by_user[row["user_id"]] is row
            and row["expires_at"] > now,
        }
        for row in accepted
    ]


def player_plays(payloads: list[dict]) -> list[dict]:
    def join_artist_names(artists) -> str:
        return ", ".join(
            name
            for artist in artists or []
            if (name := get_nested(artist, str, "name")) is not None
        )

    plays = {}
    for payload in filter_and_sort_payloads(payloads, "player"):
        for item in get_nested(parse_json_object(payload["body"]), list, "items") or []:
            try:
                played_at = datetime.fromisoformat(
                    get_nested(item, str, "played_at") or ""
                ).replace(microsecond=0)
            except ValueError:
                continue
            track = get_nested(item, dict, "track")
            track_number = get_nested(item, int, "track", "track_number")
            play = {
                "user_id": payload["user_id"],
                "listened_at": played_at,
                "track_id": get_nested(track, str, "id"),
                "track_name": get_nested(track, str, "name"),
                "artist_name": join_artist_names(get_nested(track, list, "artists")),
                "release_name": get_nested(track, str, "album", "name"),
                "release_artist_name": join_artist_names(
                    get_nested(track, list, "album", "artists")
                ),
                "duration_ms": get_nested(track, int, "duration_ms"),
                "track_number": track_number if (track_number or 0) < 2**31 else None,
                "isrc": get_nested(track, str, "external_ids", "isrc"),
            }
            if None not in (play["user_id"], play["track_id"], play["track_name"]):
                plays.setdefault((play["user_id"], played_at, play["track_id"]), play)
    return [
        {
            **play,
            "latest_listened_at": max(
                played_at
                for user_id, played_at, _ in plays
                if user_id == play["user_id"]
            ),
        }
        for play in plays.values()
    ]


def scrobbles(payload: dict) -> list[dict]:
    is_legacy = payload["protocol"] == "legacy"
    keys = (
        ("a", "t", "i", "b", "n")
        if is_legacy
        else ("artist", "track", "timestamp", "album", "trackNumber")
    )
    try:
        pairs = parse_qsl(payload["body"], keep_blank_values=True, errors="strict")
    except UnicodeDecodeError:
        return []
    entries = {}
    for key, value in pairs:
        name, _, index = key.removesuffix("]").partition("[")
        if name in keys and (index or not is_legacy):
            entries.setdefault(int(index or 0), {}).setdefault(name, value)
    scrobbles = []
    for entry_no in count() if is_legacy else entries:
        artist, track, timestamp, album, track_number = map(
            entries.get(entry_no, {}).get, keys
        )
        has_names = (
            None not in (artist, track, album)
            if is_legacy
            else (artist or "").strip() and (track or "").strip()
        )
        if (
            payload["user_id"] is None
            or not has_names
            or not parse_listened_at(timestamp, payload)
        ):
            return scrobbles if is_legacy else []
        ids = {
            "payload_id": payload["payload_id"],
            "entry_no": entry_no,
            "user_id": payload["user_id"],
        }
        names = {
            "artist_name": artist,
            "track_name": track,
            "release_name": album or None,
        }
        scrobbles.append(
            {
                **ids,
                **names,
                "listened_at": parse_listened_at(timestamp, payload),
                "track_number": track_number or None,
            }
        )
    return scrobbles


def external_tracks(payloads: list[dict]) -> list[dict]:
    def get_entries_with_id(parent, key: str) -> list[dict]:
        return [
            entry
            for entry in get_nested(parent, list, key) or []
            if get_nested(entry, str, "id") is not None
        ]

    albums, tracks, artists = {}, {}, {}
    for payload in filter_and_sort_payloads(payloads, "album"):
        album = parse_json_object(payload["body"])
        if (service := get_nested(album, str, "service")) is None:
            continue
        albums[service, album.get("id")] = {
            **album,
            "expires_at": payload["received_at"] + timedelta(180),
        }
        for parent in reversed([*get_entries_with_id(album, "tracks"), album]):
            artists.update(
                {
                    (service, artist["id"]): artist.get("name")
                    for artist in get_entries_with_id(parent, "artists")[::-1]
                }
            )
        tracks.update(
            {
                (service, track["id"]): (track, album)
                for track in get_entries_with_id(album, "tracks")[::-1]
            }
        )
    rows = []
    for (service, track_id), (track, source) in tracks.items():
        album = (
            albums[service, source["id"]]
            if "id" in source
            else {"release_date": source.get("release_date")}
        )
        artist_ids = [artist["id"] for artist in get_entries_with_id(track, "artists")]
        rows.append(
            {
                "service": service,
                "track_id": track_id,
                "track_name": track.get("name"),
                "track_number": track.get("track_number"),
                "artist_ids": artist_ids,
                "artist_names": [
                    artists[service, artist_id] for artist_id in artist_ids
                ],
                "album_id": album.get("id"),
                "album_name": album.get("name"),
                **{
                    name: album.get(name)
                    for name in ("album_type", "release_date", "expires_at")
                },
            }
        )
    return rows
