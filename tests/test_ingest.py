"""Tests for submission parsing, protocol conversion and listen store maintenance."""

import json
import uuid
from collections import Counter

import pytest

from tests.odd_tables import RECEIVED_AT, RECEIVED_EPOCH_SECONDS
from tests.plain import payloads as plain
from tests.support import (
    assert_same_rows,
    run_reference_query,
    group_rows,
    select_columns,
    collect_rows,
    stop,
    table,
)
from tonearm.functions.times import utc
from tonearm.operators.ingest.summaries import summarize_listens
from tonearm.plans.dumps.exports import export_incremental_analytic_dump
from tonearm.plans.ingest import daily, jobs
from tonearm.plans.ingest.listen_store import (
    LISTENS,
    REJECTED,
    REJECTED_LISTENS,
    TEXTS,
    ListenStore,
)
from tonearm.plans.stats.jobs import stats_ranges
from tonearm.sources.listen_table import ListenTable
from tonearm.sources.schemas import LISTEN_KEY
from tonearm.sources.store import Store
from tonearm.sources.tables import Tables


@pytest.fixture(scope="module")
def payloads(data_dir):
    return table(data_dir, "payloads")


@pytest.fixture(scope="module")
def new_listens(data_dir, payloads):
    return plain.new_listens(
        payloads, table(data_dir, "track_texts"), table(data_dir, "listens")
    )


def test_envelope_validation_reports_first_error(spark, data_dir, payloads, out):
    accepted = {
        payload["payload_id"]: (listen_type, len(elements))
        for payload, listen_type, elements, _ in plain.validate_payloads(payloads)
    }
    expected = [
        {
            "payload_id": payload["payload_id"],
            "user_id": payload["user_id"],
            "reject_reason": plain.get_envelope_error(payload),
            **dict(
                zip(
                    ("listen_type", "listen_count"),
                    accepted.get(payload["payload_id"], (None, None)),
                )
            ),
        }
        for payload in plain.filter_and_sort_payloads(payloads, "native")
    ]
    assert len(group_rows(expected, "reject_reason")) == 9
    assert_same_rows(jobs.parse_submissions(spark, data_dir, out), expected)
    rejected_df = (
        Store(spark, out).read("envelope_verdicts").filter("rejected_body IS NOT NULL")
    )
    assert rejected_df.count() == len(expected) - len(accepted)


def test_listen_validation_reports_first_error(spark, data_dir, payloads):
    expected = [
        {
            "payload_id": payload["payload_id"],
            "position": position,
            "reject_reason": error,
            "payload_ok": not any(errors),
        }
        for payload, _, _, errors in plain.validate_payloads(payloads)
        for position, error in enumerate(errors)
    ]
    assert len(group_rows(expected, "reject_reason")) == 8
    assert_same_rows(jobs.validate_listens(spark, data_dir), expected)


def test_duplicate_texts_share_an_msid_and_are_registered_once(
    spark, data_dir, payloads, out
):
    texts = table(data_dir, "track_texts")
    result_df = jobs.assign_msids(spark, data_dir, out)
    without_msid_df = result_df.drop("recording_msid")
    assert_same_rows(
        without_msid_df,
        select_columns(
            plain.identified_listens(payloads, texts), *without_msid_df.columns
        ),
    )

    rows = collect_rows(result_df)
    new_assignments = {
        (plain.build_text_key(row), row["recording_msid"])
        for row in rows
        if row["known_msid"] is None
    }
    new_msids = {msid for _, msid in new_assignments}
    assert len(new_assignments) == len(new_msids) == len(dict(new_assignments))
    assert all(str(uuid.UUID(msid)) == msid for msid in new_msids)
    assert new_msids.isdisjoint(text["recording_msid"] for text in texts)
    assert all(row["known_msid"] in (None, row["recording_msid"]) for row in rows)

    assert_same_rows(jobs.assign_msids(spark, data_dir, out), rows)
    assert sorted(
        row["recording_msid"] for row in collect_rows(Store(spark, out).read(TEXTS))
    ) == sorted(new_msids)


def test_ingest_stores_each_new_listen_once(
    spark, data_dir, payloads, new_listens, out
):
    first_run_df = jobs.ingest_listens(spark, data_dir, out).drop("recording_msid")
    assert_same_rows(first_run_df, select_columns(new_listens, *first_run_df.columns))
    assert_same_rows(
        jobs.ingest_listens(spark, data_dir, out).drop("recording_msid"), first_run_df
    )

    listen_store = ListenStore(Tables(spark, data_dir), out)
    listen_store.compact()
    stored_df = listen_store.store.read(LISTENS)
    assert_same_rows(
        listen_store.summaries(),
        summarize_listens(
            stored_df.select(*LISTEN_KEY).union(
                listen_store.tables.listens.select(*LISTEN_KEY)
            )
        ),
    )
    parsed_rows = [
        {**row, "info": json.loads(row["additional_info"] or "{}")}
        for row in collect_rows(stored_df)
    ]
    assert_same_rows(
        select_columns(parsed_rows, "payload_id", "position", "info"),
        select_columns(new_listens, "payload_id", "position", "info"),
    )
    valid_payload_count = sum(
        not any(errors) for *_, errors in plain.validate_payloads(payloads)
    )
    assert (
        listen_store.store.read(REJECTED).dropna(subset="reject_reason").count()
        == len(group_rows(payloads, "protocol")["native"]) - valid_payload_count
    )


def test_converted_and_native_listens_are_merged_without_duplicates(
    spark, data_dir, payloads, new_listens
):
    def build_dedup_key(row: dict) -> tuple:
        names = {
            name: (row[name] or "").strip() or None
            for name in ("track_name", "artist_name", "release_name")
        }
        return (
            row["user_id"],
            row["listened_at"],
            plain.build_text_key({"duration_ms": None, **row, **names}),
        )

    text_key_by_msid = {
        text["recording_msid"]: plain.build_text_key(text)
        for text in table(data_dir, "track_texts")
    }
    existing_keys = {
        (
            row["user_id"],
            row["listened_at"],
            text_key_by_msid.get(row["recording_msid"]),
        )
        for row in table(data_dir, "listens")
    }
    scrobbles = [
        row
        for form in plain.filter_and_sort_payloads(payloads, "scrobble", "legacy")
        for row in plain.scrobbles(form)
    ]
    incoming_keys = {
        key
        for key in map(
            build_dedup_key, new_listens + plain.player_plays(payloads) + scrobbles
        )
        if all(key[2][:2])
    }

    store = Store(spark)
    jobs.ingest_all_protocols(spark, data_dir, store.root)
    stored_keys = list(map(build_dedup_key, collect_rows(store.read(LISTENS))))
    assert len(stored_keys) == len(set(stored_keys)) > len(new_listens)
    rejected_keys = set(
        map(build_dedup_key, collect_rows(store.read(REJECTED_LISTENS)))
    )
    assert (
        incoming_keys - existing_keys - rejected_keys
        <= set(stored_keys)
        <= incoming_keys
    )


def test_invalid_converted_listens_are_quarantined_with_reject_reason(
    spark, make_tables, out
):
    plays = [
        ("Fine", 1000, 2024),
        ("N\0l", 1000, 2024),
        ("Short", -5, 2024),
        (" ", 1000, 2024),
        ("Early", None, 1999),
    ]
    items = [
        {
            "played_at": f"{year}-01-01",
            "track": {
                "id": name,
                "name": name,
                "duration_ms": duration_ms,
                "artists": [{"name": "B"}],
            },
        }
        for name, duration_ms, year in plays
    ]
    bodies = {
        "player": json.dumps({"items": items}),
        "scrobble": f"artist=B%00&track=T&timestamp={RECEIVED_EPOCH_SECONDS}",
    }
    payloads = [
        {
            "payload_id": payload_id,
            "protocol": protocol,
            "user_id": 1,
            "received_at": RECEIVED_AT,
            "body": body,
        }
        for payload_id, (protocol, body) in enumerate(bodies.items())
    ]
    input_dir = make_tables(payloads=payloads, listens=[], track_texts=[])
    for _ in range(2):
        assert [
            row["track_name"]
            for row in collect_rows(jobs.ingest_all_protocols(spark, input_dir, out))
        ] == ["Fine"]
    rejected = collect_rows(
        Store(spark, out).read(REJECTED_LISTENS).orderBy("payload_id", "position")
    )
    assert [row["reject_reason"] for row in rejected] == [
        "nul",
        "duration",
        "name",
        "time",
        "nul",
    ]


def test_additional_info_is_flattened_at_any_depth(spark, data_dir, payloads):
    type_names = {
        str: "string",
        int: "number",
        float: "number",
        bool: "boolean",
        list: "list",
        type(None): "null",
    }
    expected = [
        {
            "payload_id": row["payload_id"],
            "position": row["position"],
            "path": path,
            "value_type": type_names[type(value)],
            "string_value": plain.typed_or_none(value, str),
            "number_value": (
                float(value) if type_names[type(value)] == "number" else None
            ),
            "boolean_value": plain.typed_or_none(value, bool),
            "list_length": len(value) if type(value) is list else None,
            "value_json": value,
        }
        for row in plain.valid_listens(payloads)
        for path, value in plain.leaves(row["info"]).items()
    ]
    rows = collect_rows(jobs.flatten_additional_info(spark, data_dir))
    assert_same_rows(
        [{**row, "value_json": json.loads(row["value_json"])} for row in rows], expected
    )


def test_convert_player_plays(spark, data_dir, payloads):
    assert_same_rows(
        jobs.convert_player_plays(spark, data_dir), plain.player_plays(payloads)
    )


def test_convert_scrobbles(spark, data_dir, payloads):
    forms = plain.filter_and_sort_payloads(payloads, "scrobble", "legacy")
    assert_same_rows(
        jobs.convert_scrobbles(spark, data_dir),
        [row for form in forms for row in plain.scrobbles(form)],
    )


def test_incremental_analytic_dump_never_mixes_catalog_and_submitted_values(
    spark, data_dir, new_listens
):
    def build_lookup(rows, value_column, *key_columns):
        return {
            key: group[0][value_column]
            for key, group in group_rows(rows, *key_columns).items()
        }

    manual_matches = build_lookup(
        run_reference_query(data_dir, "manual_matches"),
        "recording_mbid",
        "user_id",
        "recording_msid",
    )
    auto_matches = build_lookup(
        table(data_dir, "track_texts"), "recording_mbid", "recording_msid"
    )
    consensus_matches = build_lookup(
        run_reference_query(data_dir, "consensus_mappings"),
        "recording_mbid",
        "recording_msid",
    )
    canonical_releases = build_lookup(
        run_reference_query(data_dir, "canonical_recording_redirects"),
        "canonical_release_mbid",
        "recording_mbid",
    )
    release_names = build_lookup(table(data_dir, "releases"), "name", "release_mbid")
    recordings = group_rows(table(data_dir, "recordings"), "recording_mbid")

    def build_expected_row(row: dict) -> dict:
        msid, info = row["known_msid"], row["info"]
        candidates = {
            "own": manual_matches.get((row["user_id"], msid)),
            "auto": auto_matches.get(msid),
            "consensus": consensus_matches.get(msid),
        }
        source, mbid = next(
            (candidate for candidate in candidates.items() if candidate[1] is not None),
            (None, None),
        )
        if mbid not in recordings:
            ids = {
                name: info.get(name) or None
                for name in ("recording_mbid", "release_mbid")
            }
            ids |= {
                "artist_credit_id": None,
                "artist_credit_mbids": list(
                    filter(None, info.get("artist_mbids") or [])
                ),
            }
            return {
                **row,
                **ids,
                "source": "submitted",
                "recording_name": row["track_name"],
            }
        (recording,) = recordings[mbid]
        return {
            **row,
            **recording,
            "source": source,
            "recording_name": recording["name"],
            "artist_name": recording["artist_credit_name"],
            "artist_credit_mbids": [
                credit["artist_mbid"]
                for credit in recording["credits"]
                if credit and credit["artist_mbid"]
            ],
            "release_mbid": canonical_releases.get(mbid),
            "release_name": release_names.get(canonical_releases.get(mbid)),
        }

    result_df = export_incremental_analytic_dump(spark, data_dir)
    assert_same_rows(
        result_df,
        select_columns(map(build_expected_row, new_listens), *result_df.columns),
    )


def test_daily_run_imports_each_new_listen_once_with_updated_matches(
    spark, data_dir, new_listens, out, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(ListenTable, "import_increment", stop)
        daily.daily_listen_run(spark, data_dir, out)
    rows = collect_rows(daily.daily_listen_run(spark, data_dir, out))
    key_columns = ["payload_id", "position", "user_id", "listened_at"]
    assert_same_rows(
        select_columns(rows, *key_columns), select_columns(new_listens, *key_columns)
    )
    assert [
        entry["dump_id"] for entry in Tables(spark, out).imported_listens.ledger
    ] == [0, 1]

    listen_counts = Counter(
        row["user_id"] for row in table(data_dir, "listens") + new_listens
    )
    assert Tables(spark, out).listens.count() == listen_counts.total()
    baseline_rows = group_rows(
        collect_rows(export_incremental_analytic_dump(spark, data_dir)),
        "payload_id",
        "position",
    )
    match_columns = ["source", "recording_mbid", "recording_name", "artist_name"]
    assert set(group_rows(rows, "stage")) == {"kept", "exact", "fuzzy"}
    for row in rows:
        assert row["user_rows"] == listen_counts[row["user_id"]]
        assert row["settled_mbid"] == (
            None if row["stage"] == "fuzzy" else row["recording_mbid"]
        )
        if row["stage"] == "kept":
            assert select_columns([row], *match_columns) == select_columns(
                baseline_rows[row["payload_id"], row["position"]], *match_columns
            )
        elif row["stage"] == "exact" and row["source"] != "own":
            assert (row["source"], row["recording_mbid"]) == ("auto", row["exact_mbid"])
