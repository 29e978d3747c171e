"""Edge-case test data that still conforms to the schemas. All values and malformed payload bodies are synthetic."""

import json
import random
from datetime import timedelta
from pathlib import Path

import pyarrow as pa
import pyarrow.parquet as pq
from pyspark.sql.pandas.types import to_arrow_schema
from pyspark.sql.types import StructType

from tonearm.functions.times import utc
from tonearm.sources import schemas

_CREDIT_COLUMNS = "name artist_credit_id artist_credit_name credits"
NON_NULLABLE_COLUMNS = {
    "listens": "user_id listened_at created recording_msid artist_name recording_name",
    "history_lines": "file_name line",
    "payloads": "payload_id protocol received_at body",
    "track_texts": "recording_msid track_name artist_name",
    "accounts": "user_id user_name",
    "user_actions": "action_id user_id created kind",
    "playlists": "playlist_id playlist_mbid creator_id name is_public created",
    "artists": "artist_mbid name is_placeholder",
    "recordings": f"recording_mbid {_CREDIT_COLUMNS}",
    "releases": f"release_mbid release_id release_group_mbid {_CREDIT_COLUMNS}",
    "release_groups": f"release_group_mbid {_CREDIT_COLUMNS}",
    "areas": "area_id name",
}
RECEIVED_AT = utc(2025, 2, 9, 12)
RECEIVED_EPOCH_SECONDS = int(RECEIVED_AT.timestamp())
SAMPLE_UUID = "0f0e0d0c-0b0a-4908-8706-050403020100"


def write_table(data_dir: Path, name: str, rows: list[dict]) -> None:
    schema = to_arrow_schema(StructType.fromDDL(getattr(schemas, name.upper())))
    pq.write_table(pa.Table.from_pylist(rows, schema), data_dir / f"{name}.parquet")


def listen(
    user_id: int, seconds: float, recording: str | None = "r", **overrides
) -> dict:
    """Build a listen row timestamped `seconds` after the start of 2024."""
    timestamp = utc(2024) + timedelta(seconds=seconds)
    names = {
        "artist_name": "artist",
        "recording_name": str(recording),
        "recording_msid": f"text-{recording}",
    }
    ids = {"recording_mbid": recording, "artist_credit_mbids": [f"by-{recording}"]}
    return {
        "user_id": user_id,
        "listened_at": timestamp,
        "created": timestamp,
        **names,
        **ids,
        **overrides,
    }


def make_action(action_id: int, user_id: int, kind: str, **overrides) -> dict:
    """Build a user action row created `action_id` seconds after the start of February 2025."""
    created = utc(2025, 2) + timedelta(seconds=action_id)
    return {
        "action_id": action_id,
        "user_id": user_id,
        "kind": kind,
        "created": created,
        **overrides,
    }


def _make_submission(*elements, listen_type: str = "import") -> str:
    return json.dumps({"listen_type": listen_type, "payload": elements})


def _make_listen_element(
    listened_at=RECEIVED_EPOCH_SECONDS - 60, track: dict | None = None, **info
) -> dict:
    metadata = {
        "track_name": "Song",
        "artist_name": "Band",
        "additional_info": info,
        **(track or {}),
    }
    return {"listened_at": listened_at, "track_metadata": metadata}


def _native_bodies() -> list[str]:
    valid_body = _make_submission(_make_listen_element())
    nested_info = {"leaf": 1}
    for _ in range(300):
        nested_info = {"down": nested_info}
    elements = [
        *(
            _make_listen_element(timestamp)
            for timestamp in (
                1033430399,
                1033430400,
                RECEIVED_EPOCH_SECONDS + 3599,
                RECEIVED_EPOCH_SECONDS + 3600,
                f"00{RECEIVED_EPOCH_SECONDS}",
            )
        ),
        *(
            _make_listen_element(timestamp)
            for timestamp in (
                float(RECEIVED_EPOCH_SECONDS),
                True,
                None,
                "",
                "-5",
                f"{RECEIVED_EPOCH_SECONDS}\n",
                10**30,
            )
        ),
        *(
            _make_listen_element(track={"track_name": name})
            for name in ("　 ", " Song\n", 7, "a\0b", "a\\u0000b")
        ),
        *(
            _make_listen_element(tags=tags)
            for tags in (
                [],
                ["x"] * 50,
                ["x"] * 51,
                ["\U0001f3b5" * 64],
                ["x" * 65],
                [1],
                [None],
                "x",
            )
        ),
        *(
            _make_listen_element(duration=value)
            for value in (0, 1, 2073600, 2073601, "12", 1.5, None, True)
        ),
        *(
            _make_listen_element(duration_ms=value)
            for value in (999, 2073600000, 2073600001)
        ),
        *(
            _make_listen_element(recording_mbid=value)
            for value in (
                "",
                None,
                f"{{{SAMPLE_UUID}}}",
                f"urn:uuid:{SAMPLE_UUID}",
                "x",
                5,
            )
        ),
        *(
            _make_listen_element(artist_mbids=value)
            for value in (
                None,
                [],
                [None, "", SAMPLE_UUID.upper()],
                ["x"],
                [3],
                SAMPLE_UUID,
            )
        ),
        *(
            _make_listen_element(track_number=value)
            for value in (0, "0", "", None, 3, "3", "A3")
        ),
        _make_listen_element(duration=1, duration_ms=1000),
        _make_listen_element(**{"k\0ey": "fine"}),
        _make_listen_element(nested=[[{"bad": 'quote " then \0'}]]),
        _make_listen_element(
            **{
                "a": {"b": 1},
                "a.b": 2,
                "c.d": 3,
                "c": {"d": [4, None]},
                "empty": {},
                "": {"": 1.5e3},
            }
        ),
        _make_listen_element(**nested_info),
        {**_make_listen_element(), "extra": 1},
        {"listened_at": RECEIVED_EPOCH_SECONDS},
        None,
        [],
    ]
    return [
        *(_make_submission(element) for element in elements),
        *(valid_body + suffix for suffix in (" ", " x", "]", ",5", valid_body)),
        valid_body.replace('"Song"', '"First", "track_name": "Last"'),
        valid_body.replace(
            '"additional_info": {}',
            '"additional_info": {"a": {"b": 1}, "a.b": 2, "a": {"b": 3}}',
        ),
        valid_body.replace('"Song"', "NaN"),
        valid_body.replace('"', "'"),
        valid_body + " " * 10_240,
        valid_body + " " * 10_240_000,
        _make_submission(*[None] * 1001),
        _make_submission(
            _make_listen_element(), _make_listen_element(), listen_type="single"
        ),
        _make_submission(_make_listen_element(), listen_type="playing_now"),
        _make_submission(_make_listen_element(), listen_type="Single"),
        _make_submission(),
        "",
        "null",
        "[" * 5000,
    ]


def _other_bodies() -> dict[str, list[str]]:
    entry = f"artist[0]=A&track[0]=T&timestamp[0]={RECEIVED_EPOCH_SECONDS}"
    legacy = f"a[0]=&t[0]=T&b[0]=&i[0]={RECEIVED_EPOCH_SECONDS}"
    track = {
        "id": "t1",
        "name": "Song",
        "duration_ms": "5",
        "track_number": 2**40,
        "artists": [None, {"name": 1}],
    }
    timestamps = (
        "2025-02-09T10:00:00.999+02:00",
        "2025-02-09T08:00Z",
        "2025-02-30T10:00:00Z",
        "2025",
        5,
        "now",
    )
    artist = {"id": "p1", "name": "First"}
    tracks = [
        {"id": "s1", "name": "One", "artists": [artist, {"name": "no id"}]},
        {"id": "s1"},
        {"name": "no id"},
        3,
    ]
    album = {
        "service": "delta",
        "id": "d1",
        "name": "Old",
        "artists": [{**artist, "name": "Later"}],
        "tracks": tracks,
    }
    return {
        "scrobble": [
            f"artist=A+%2B&track=T%3D=&timestamp={RECEIVED_EPOCH_SECONDS}&artist[0]=ignored&api_key[7]=x",
            f"{entry}&album[0]=%FF",
            f"{entry}&album[0]=%EF%BF%BD",
            f"{entry}&album[3]=alone",
            entry.replace("=A", "=+%09"),
            entry.replace("[0]", "[12]"),
            "",
        ],
        "legacy": [
            legacy,
            f"{legacy}&{legacy.replace('[0]', '[2]')}",
            legacy.replace("b[0]=", "b[0]"),
            legacy[6:],
        ],
        "player": [
            json.dumps(
                {
                    "items": [
                        {"played_at": timestamp, "track": track}
                        for timestamp in timestamps
                    ]
                    + [None]
                }
            ),
            '{"items": 1}',
        ],
        "loved": [
            '{"tracks": []}',
            '{"tracks": [null, {}, {"mbid": 4}, {"mbid": "%s"}]}' % SAMPLE_UUID,
            '{"tracks": {}}',
        ],
        "album": [
            json.dumps(album),
            json.dumps({**album, "name": "New", "tracks": None, "artists": []}),
            '{"id": "x"}',
        ],
    }


def odd_payloads() -> list[dict]:
    bodies = [
        (protocol, body)
        for protocol, protocol_bodies in {
            "native": _native_bodies(),
            **_other_bodies(),
        }.items()
        for body in protocol_bodies
    ]
    return [
        {
            "payload_id": 10**9 + index,
            "protocol": protocol,
            "user_id": 9000 + index,
            "received_at": RECEIVED_AT,
            "body": body,
        }
        for index, (protocol, body) in enumerate(bodies)
    ]


def roughen_tables(source_dir: Path, target_dir: Path, fraction: float = 0.02) -> None:
    """Copy the tables, injecting nulls, duplicates and edge-case payloads.

    Each nullable value, array element and struct field is set to null with probability `fraction`.
    """
    rand = random.Random(7).random

    def perturb(value, nullable: bool = True):
        if nullable and rand() < fraction:
            return None
        if isinstance(value, dict):
            return {key: perturb(item) for key, item in value.items()}
        if isinstance(value, list):
            return [
                perturb(item)
                for item in value + (value[:1] if rand() < fraction else [])
            ]
        return value

    for name, non_nullable in NON_NULLABLE_COLUMNS.items():
        rows = pq.read_table(source_dir / f"{name}.parquet").to_pylist()
        rows = [
            {
                column: perturb(value, column not in non_nullable.split())
                for column, value in row.items()
            }
            for row in rows
        ]
        if name in ("listens", "history_lines"):
            rows += [row for row in rows if rand() < fraction] * 2
        write_table(
            target_dir, name, rows + odd_payloads() if name == "payloads" else rows
        )
