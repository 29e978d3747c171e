"""Tests for range boundaries, chart truncation, and the jobs that publish statistics and reports."""

import uuid
from datetime import timedelta

import pytest

from tests.odd_tables import listen
from tests.support import (
    assert_same_rows,
    run_reference_query,
    group_rows,
    get_physical_plan,
    collect_rows,
    stop,
)
from tonearm.functions.times import utc
from tonearm.operators import popularity
from tonearm.operators.stats import charts
from tonearm.operators.stats.ranges import named_ranges, window_start
from tonearm.plans.datasets import Datasets
from tonearm.plans.popularity import incremental
from tonearm.plans.popularity.jobs import popularity_datasets
from tonearm.plans.stats import jobs
from tonearm.plans.year.report import RECORDS, YearReport
from tonearm.sources.formats import Output


@pytest.mark.parametrize(
    ("latest", "name", "bounds"),
    [
        (
            utc(2024, 1, 1, 9),
            "this_week",
            (utc(2023, 12, 18), utc(2023, 12, 25), utc(2024)),
        ),
        (utc(2024, 1, 2), "this_week", (utc(2023, 12, 25), utc(2024), utc(2024, 1, 2))),
        (utc(2024, 3, 1), "this_month", (utc(2024, 1), utc(2024, 2), utc(2024, 3))),
        (utc(2024, 1, 1), "this_year", (utc(2022), utc(2023), utc(2024))),
        (
            utc(2024, 1, 7, 23),
            "week",
            (utc(2023, 12, 18), utc(2023, 12, 25), utc(2024)),
        ),
        (utc(2024, 3, 31), "quarter", (utc(2023, 7), utc(2023, 10), utc(2024))),
        (utc(2024, 7, 1), "half_yearly", (utc(2023, 7), utc(2024), utc(2024, 7))),
        (utc(2024, 7, 1, 5), "all_time", (utc(2002), utc(2002), utc(2024, 7, 1, 5))),
    ],
)
def test_range_bounds_at_calendar_boundaries(latest, name, bounds):
    (period,) = named_ranges(latest, [name])
    assert (period.activity_from_ts, period.from_ts, period.to_ts) == bounds


def test_window_starts_on_first_of_month_and_preserves_time_of_day():
    assert window_start(utc(2025, 2, 9, 23, 5), 180) == utc(2024, 8, 1, 23, 5)


@pytest.mark.parametrize(
    "name", ["stats_ranges", "user_listening_activity", "sitewide_listening_activity"]
)
def test_listens_at_and_around_range_boundaries(spark, make_tables, name):
    latest = utc(2024, 7, 1, 12)
    bounds = {
        bound
        for period in named_ranges(latest)
        for bound in (period.activity_from_ts, period.from_ts, period.to_ts)
    }
    timestamps = [
        bound + timedelta(microseconds=offset)
        for bound in sorted(bounds)
        for offset in (-1, 0, 1)
    ][:-1]
    input_dir = make_tables(
        listens=[
            listen(user_id, 0, listened_at=ts) for user_id, ts in enumerate(timestamps)
        ]
    )
    assert_same_rows(
        getattr(jobs, name)(spark, input_dir), run_reference_query(input_dir, name)
    )


def test_charts_are_truncated_before_invalid_rows_are_dropped(spark, make_tables):
    def make_listens(
        count: int, name: str, artist_mbid: str | None, user_id: int = 1
    ) -> list[dict]:
        return [
            listen(
                user_id,
                5,
                artist_name=name,
                artist_credit_mbids=artist_mbid and [artist_mbid],
            )
        ] * count

    long_tail = [
        row
        for i in range(1100)
        for row in make_listens(2, f"n{i}", str(uuid.UUID(int=i)))
    ]
    top_artist_listens = (
        make_listens(400, "abba", None)
        + make_listens(300, "ABBA", None)
        + make_listens(7, "Abba", None, user_id=2)
    )
    input_dir = make_tables(
        listens=top_artist_listens
        + make_listens(9, "broken", "no uuid")
        + make_listens(1, "", None)
        + long_tail,
        artists=[],
    )
    for job, top_count in (
        (jobs.user_top_artists, 700),
        (jobs.sitewide_top_artists, 507),
    ):
        rows = [
            row
            for row in collect_rows(job(spark, input_dir))
            if row["stats_range"] == "all_time" and row.get("user_id") != 2
        ]
        by_rank = {
            row["rank"]: (row["artist_name"], row["listen_count"], row["total_count"])
            for row in rows
        }
        assert set(by_rank) == set(range(1, 1001)) - {2}
        assert by_rank[1] == ("ABBA", top_count, 1102)


def test_statistics_handle_empty_input(spark, make_tables):
    input_dir = make_tables(listens=[], artists=[])
    assert {
        row["listen_count"] for row in collect_rows(jobs.stats_ranges(spark, input_dir))
    } == {0}
    assert jobs.user_top_artists(spark, input_dir).isEmpty()


def test_year_report_resumes_after_failure_and_rewrites_single_section(
    spark, small_dir, out
):
    report = YearReport(Datasets(spark, small_dir), out)
    build_genres, report.sections["genres"] = report.sections["genres"], stop
    with pytest.raises(InterruptedError):
        report.run()
    report.sections = {**dict.fromkeys(report.sections, stop), "genres": build_genres}
    report.run()
    original_records = collect_rows(report.store.read(RECORDS))
    assert any(record["genres"] for record in original_records)

    report.sections["genres"] = lambda: build_genres().limit(0)
    report.rewrite("genres")
    assert_same_rows(
        report.store.read(RECORDS),
        [{**record, "genres": None} for record in original_records],
    )


def test_completed_year_report_is_recomputed_on_next_run(spark, make_tables, out):
    for count in (2, 5):
        report = YearReport(
            Datasets(spark, make_tables(listens=[listen(1, 0)] * count, recordings=[])),
            out,
        )
        report.sections |= dict.fromkeys(
            report.sections.keys() - {"summary"}, lambda: spark.sql("SELECT 1L, 0")
        )
        report.run()
        assert report.store.read(RECORDS).first().summary.listen_count == count


def test_popularity_corpora_can_be_processed_separately(spark, small_dir, out):
    expected = run_reference_query(small_dir, "popularity_datasets")
    assert_same_rows(
        popularity_datasets(spark, small_dir, out, ["history"]),
        group_rows(expected, "corpus")["history"],
    )
    assert_same_rows(popularity_datasets(spark, small_dir, out, ["live"]), expected)


def test_incremental_popularity_counts_every_listen_once(spark, data_dir, out):
    exact_counts = group_rows(
        run_reference_query(data_dir, "popularity_datasets"), "corpus", "entity", "mbid"
    )
    incremental.popularity_incremental_approx(spark, data_dir, out)
    rows = collect_rows(incremental.popularity_incremental_approx(spark, data_dir, out))
    assert len(rows) == sum(
        corpus == "live" and entity in ("recording", "artist")
        for corpus, entity, _ in exact_counts
    )
    for row in rows:
        (expected,) = exact_counts["live", row["entity"], row["mbid"]]
        assert row["listen_count"] == expected["listen_count"]
        assert row["user_count"] == pytest.approx(
            expected["user_count"], rel=0.05, abs=1
        )


def test_sketch_size_and_error_are_bounded_at_high_cardinality(spark):
    def build_sketches(start: int, end: int):
        listens = spark.range(start, end).selectExpr(
            "id AS user_id",
            "'hit' AS recording_mbid",
            "array('star') AS artist_credit_mbids",
        )
        return popularity.build_popularity_sketches(listens)

    merged = popularity.merge_sketches(
        build_sketches(0, 200_000), build_sketches(100_000, 300_000)
    )
    assert all(len(row["audience"]) < 17_000 for row in collect_rows(merged))
    assert [
        row["user_count"]
        for row in collect_rows(popularity.estimate_popularity(merged))
    ] == pytest.approx([300_000] * 2, rel=0.03)


def test_user_chart_has_no_shuffle_after_exploding_ranges(spark, small_dir):
    plan = get_physical_plan(jobs.user_top_recordings(spark, small_dir))
    assert "Exchange" not in plan.partition("Generate")[0]


def test_chart_matches_reference_for_skewed_users(spark, data_dir, monkeypatch):
    monkeypatch.setattr(charts, "ENTITIES_PER_TASK", 100)
    chart = jobs.user_top_recordings(spark, data_dir)
    assert "Union" in get_physical_plan(chart)
    assert_same_rows(chart, run_reference_query(data_dir, "user_top_recordings"))


def test_year_report_sections_are_never_broadcast(spark, make_tables, out, monkeypatch):
    plans, original_write = [], Output.write
    monkeypatch.setattr(
        Output,
        "write",
        lambda output, path: (
            plans.append(get_physical_plan(output.rows)),
            original_write(output, path),
        ),
    )
    report = YearReport(Datasets(spark, make_tables(listens=[listen(1, 0)])), out)
    section_names = ("summary", "similar_users", "missed_playlist", "genres")
    report.sections = dict.fromkeys(
        section_names, lambda: spark.sql("SELECT 1L, array_repeat(0, 366)")
    )
    report.run()
    report.rewrite("genres")
    assert sum("Join" in plan for plan in plans) == 2 and not any(
        "Broadcast" in plan for plan in plans
    )
