"""Tests for table publishing, dumps and imports."""

import gzip
import json
import uuid
import re
from pathlib import Path

import pytest
import zstandard
from pyspark.errors import PySparkException
from pyspark.sql import functions as F
from tests.support import (
    assert_same_rows,
    group_rows,
    select_columns,
    collect_rows,
    table,
)
from tonearm.functions.times import utc
from tonearm.plans.dumps import exports
from tonearm.plans.matching.jobs import unmatched_report
from tonearm.plans.popularity.jobs import popularity_datasets
from tonearm.plans.social.jobs import following_listen_feeds
from tonearm.plans.year.jobs import year_listens_per_day
from tonearm.sources import listen_dumps
from tonearm.sources.dumps import MANIFEST, Dump, DumpError
from tonearm.sources.formats import CSV, JSON_LINES, Output
from tonearm.sources.scratch import materialize, scratch_scope
from tonearm.sources.store import RETAINED_VERSIONS, Store
from tonearm.sources.tables import create_literal_table

EDGE_CASE_TEXTS = [
    "",
    " padded ",
    'a "quote", a comma',
    "back\\slash\\",
    "two\nlines\r\nthree\r",
    "\ttab",
    "#日本語 🎵",
    "null",
]


def test_failed_commit_leaves_store_unchanged(spark, out):
    store = Store(spark, out)
    store.commit(
        replace={"a": spark.range(1)},
        append={"b": spark.range(1)},
        properties={"step": 1},
    )
    failing_df = spark.range(9).filter(F.assert_true(F.col("id") < 8).isNull())
    with pytest.raises(PySparkException):
        store.commit(
            replace={"a": spark.range(5)},
            append={"b": failing_df},
            properties={"step": 2},
        )
    reopened = Store(spark, out)
    assert (
        reopened.read("a").count(),
        reopened.read("b").count(),
        reopened.properties,
    ) == (1, 1, {"step": 1})


def test_store_deletes_only_its_own_retired_folders(spark, out):
    Store(spark, out).publish("numbers", spark.range(1))
    store = Store(spark, out)
    preexisting_folders = store.folders("numbers")
    for row_count in range(2, 7):
        assert store.publish("numbers", spark.range(row_count)).count() == row_count
    assert store.retired_folders() == preexisting_folders
    assert len(list(Path(out, "numbers").iterdir())) == RETAINED_VERSIONS + 1


def test_scratch_tables_use_checkpoint_dir_and_are_deleted_on_scope_exit(spark):
    with scratch_scope(spark):
        (file,) = materialize(spark.range(3, numPartitions=1)).inputFiles()
        path = Path(file.removeprefix("file://"))
        checkpoint_dir = (
            spark.conf.get("spark.checkpoint.dir", None)
            or spark.sparkContext.getCheckpointDir()
        )
        assert path.exists() and path.is_relative_to(
            checkpoint_dir.removeprefix("file:")
        )
    assert not path.exists()


@pytest.mark.parametrize("file_format", [CSV, JSON_LINES])
def test_text_formats_round_trip(spark, file_format):
    rows = [
        {"text": text, "id": 2**63 - 1, "at": utc(1969, 12, 31, 23, 59, 59, 999_999)}
        for text in EDGE_CASE_TEXTS
    ]
    output = Output(
        create_literal_table(spark, "text string, id long, at timestamp", rows),
        file_format,
    )
    assert_same_rows(Store(spark).publish("texts", output).fillna(""), rows)


def test_restore_rejects_mismatched_or_missing_schema_version(spark, out):
    dump = Dump(spark, out).write({"numbers": Output(spark.range(2))})
    assert dump.read("numbers").count() == 2
    for manifest in ({"schema_version": 2}, {}):
        dump_dir = Path(out, str(len(manifest)))
        dump_dir.mkdir()
        (dump_dir / MANIFEST).write_text(json.dumps(manifest))
        with pytest.raises(DumpError):
            exports.restore_tables(Dump(spark, str(dump_dir)), Store(spark))


def test_read_public_dump_coalesces_timestamp_fields(spark, out):
    records = [
        {"listened_at": 1, "timestamp": 2},
        {"timestamp": 2, "ts_since_epoch": 3},
        {"ts_since_epoch": 3},
    ]
    df = create_literal_table(
        spark, "listened_at long, timestamp long, ts_since_epoch long", records
    )
    restored = listen_dumps.read_public_dump(
        Dump(spark, out).write({"listens": Output(df, JSON_LINES)})
    )
    assert sorted(row["listened_at"].timestamp() for row in collect_rows(restored)) == [
        1,
        2,
        3,
    ]


def test_tiered_compaction_of_small_folders(spark, out, monkeypatch):
    monkeypatch.setattr("tonearm.sources.store.FOLDERS_PER_MERGE", 2)
    store, folder_counts = Store(spark, out), []
    for i in range(7):
        store.commit(append={"numbers": spark.range(i, i + 1, 1, 1)})
        store.merge_small_folders()
        folder_counts.append(len(store.folders("numbers")))
    assert folder_counts == [1, 1, 2, 1, 2, 2, 3]
    assert_same_rows(store.read("numbers"), spark.range(7))


def test_public_dump_excludes_private_columns(spark, small_dir, out):
    exports.dump_and_restore_tables(spark, small_dir, out)
    assert not any(
        "email" in path.read_text() for path in Path(out, "public").rglob("*.json")
    )
    assert_same_rows(
        Store(spark, f"{out}/restored_private").read("playlists"),
        table(small_dir, "playlists"),
    )


def test_user_export_is_partitioned_by_user_and_sorted(spark, data_dir, out):
    exported = group_rows(
        collect_rows(exports.export_user_data(spark, data_dir, out)),
        "user_id",
        "section",
    )
    (root,) = Store(spark, out).folders("user_data")
    for (user_id, section), rows in exported.items():
        files = sorted(
            Path(root, f"user_id={user_id}", f"section={section}").glob("*.json")
        )
        records = [
            json.loads(line)
            for file in files
            for line in file.read_bytes().splitlines()
        ]
        assert select_columns(records, "position") == [
            {"position": position} for position in range(len(rows))
        ]
        assert section == "feedback" or all(
            record["track_name"] is not None for record in records
        )
