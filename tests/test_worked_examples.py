"""Job tests on small inputs with hand-computed results, covering ties, nulls, duplicates and boundaries."""

import uuid
from datetime import timedelta

from pyspark.sql import DataFrame

from tests.odd_tables import make_action, listen
from tests.support import collect_rows
from tonearm.functions.times import utc
from tonearm.operators import year_sections
from tonearm.plans.catalog import jobs as catalog
from tonearm.plans.datasets import NOW, SIMILAR_USERS, Datasets
from tonearm.plans.social import jobs as social
from tonearm.plans.stats import jobs as stats
from tonearm.plans.year import jobs as year
from tonearm.sources.store import Store

ONE, TWO, ALBUM = (str(uuid.UUID(int=i)) for i in (1, 2, 3))
ACCOUNTS = [
    {"user_id": user_id, "user_name": f"user {user_id}"} for user_id in (1, 2, 3)
]
DAY_SECONDS = 86_400


def collect_sorted(df: DataFrame, *columns: str) -> list[tuple]:
    """Collect the given columns or SQL expressions as a sorted list of tuples."""
    selected_df = df.selectExpr(*columns).toDF(*(f"c{i}" for i in range(len(columns))))
    return [
        tuple(row.values())
        for row in collect_rows(selected_df.orderBy(*selected_df.columns))
    ]


def release(
    mbid: str,
    release_id: int,
    album: str,
    medium: str | None,
    *tracks: str,
    **overrides,
) -> dict:
    media = medium and [
        {
            "medium_format": medium,
            "tracks": [{"recording_mbid": track} for track in tracks],
        }
    ]
    ids = {"release_mbid": mbid, "release_id": release_id, "release_group_mbid": album}
    return {
        **ids,
        "name": f"Edition {release_id}",
        "artist_credit_name": "Band",
        "media": media,
        **overrides,
    }


def test_charts_ignore_case_split_by_release_and_roll_up_to_release_group(
    spark, make_tables
):
    def make_listen(
        name: str, release_mbid: str | None, submitted_name: str | None = None
    ) -> dict:
        return listen(
            1,
            0,
            None,
            recording_name=name,
            release_mbid=release_mbid,
            release_name=submitted_name,
            artist_credit_mbids=[],
        )

    input_dir = make_tables(
        listens=[
            make_listen("Song", ONE),
            *(make_listen("song", mbid, "") for mbid in (ONE, TWO, "")),
            make_listen("air", None, "Tape"),
        ],
        releases=[release(ONE, 1, ALBUM, "CD"), release(TWO, 2, ALBUM, "CD")],
        release_groups=[
            {"release_group_mbid": ALBUM, "name": "Album", "artist_credit_name": "Band"}
        ],
        recordings=[],
    )

    def collect_chart(job, *columns: str) -> list[tuple]:
        df = job(spark, input_dir).filter("stats_range = 'all_time'")
        return collect_sorted(df, "rank", *columns, "listen_count", "total_count")

    assert collect_chart(
        stats.user_top_recordings, "recording_name", "release_mbid"
    ) == [
        (1, "Song", ONE, 2, 4),
        (2, "song", TWO, 1, 4),
        (3, "song", None, 1, 4),
        (4, "air", None, 1, 4),
    ]
    assert collect_chart(stats.user_top_releases, "release_name", "artist_name") == [
        (1, "Edition 1", "Band", 2, 3),
        (2, "Tape", "artist", 1, 3),
        (3, "Edition 2", "Band", 1, 3),
    ]
    assert collect_chart(
        stats.user_top_release_groups, "release_group_name", "release_group_mbid"
    ) == [
        (1, "Album", ALBUM, 3, 2),
        (2, "Tape", None, 1, 2),
    ]


def test_canonical_tables_prefer_albums_then_formats_then_dates(spark, make_tables):
    def make_issues(**date_parts: int) -> dict:
        return {
            "issues": [
                {"country": "XA", "date_year": 2000, **date_parts},
                {"date_year": 1900},
            ]
        }

    input_dir = make_tables(
        release_groups=[
            {
                "release_group_mbid": "mix",
                "primary_type": "Album",
                "artist_credit_name": "Various Artists",
            },
            {
                "release_group_mbid": "single",
                "primary_type": "Single",
                "artist_credit_name": "Band",
            },
            {
                "release_group_mbid": "album",
                "primary_type": "Album",
                "artist_credit_name": "Band",
            },
        ],
        releases=[
            release("sampler", 1, "mix", "CD", "c"),
            release("maxi", 2, "single", "CD", "a"),
            release("vinyl", 3, "album", "Vinyl", "b", **make_issues(date_month=1)),
            release("that year", 4, "album", "CD", "b", **make_issues()),
            release("june", 5, "album", "CD", "b", **make_issues(date_month=6)),
            release("no medium", 6, "album", None),
            release("no album", 7, "unknown", "CD", "d"),
        ],
        recordings=[
            {"recording_mbid": mbid, "name": name, "artist_credit_name": "Band"}
            for mbid, name in {
                "a": "CAFE!",
                "b": "Café",
                "c": "Other",
                "d": "Lost",
            }.items()
        ],
    )
    ranked_releases = catalog.canonical_releases(spark, input_dir)
    assert collect_sorted(
        ranked_releases, "release_rank", "release_mbid", "canonical_release_mbid"
    ) == [
        (None, "no album", None),
        (None, "no medium", "june"),
        (1, "june", "june"),
        (2, "that year", "june"),
        (3, "vinyl", "june"),
        (4, "maxi", "maxi"),
        (5, "sampler", "sampler"),
    ]
    recordings = catalog.canonical_recordings(spark, input_dir).filter(
        "NOT with_release OR release_mbid = 'maxi'"
    )
    assert collect_sorted(
        recordings, "lookup_key", "recording_mbid", "release_mbid"
    ) == [
        ("bandcafe", "b", "june"),
        ("bandcafeedition2", "a", "maxi"),
        ("bandother", "c", "sampler"),
    ]
    redirects = catalog.canonical_recording_redirects(spark, input_dir)
    assert collect_sorted(redirects, *redirects.columns) == [
        ("a", "b", "june", True),
        ("b", "b", "june", False),
        ("c", "c", "sampler", False),
    ]


def test_feedback_superseded_by_msid_or_mbid_is_never_restored(spark, make_tables):
    actions = [
        make_action(1, 1, "feedback", recording_msid="s", mbid="m", score=1),
        make_action(2, 1, "feedback", mbid="m", score=-1),
        make_action(3, 1, "feedback", mbid="m", score=0),
        make_action(4, 1, "feedback", recording_msid="t", score=1),
        make_action(5, 1, "feedback", recording_msid="t", score=7),
        make_action(6, 2, "feedback", mbid="m", score=1, created=NOW),
        make_action(7, 2, "feedback", mbid="m", score=-1, created=NOW),
        make_action(8, 2, "feedback", mbid="m", score=0),
    ]
    current_feedback = social.current_feedback(spark, make_tables(user_actions=actions))
    assert collect_sorted(current_feedback, "action_id", "score") == [(4, 1), (7, -1)]


def test_follow_graph_uses_first_follow_after_last_unfollow(spark, make_tables):
    requests = [
        (1, 2),
        (1, -2),
        (1, 2),
        (1, 2),
        (2, 1),
        (3, 2),
        (3, 3),
        (3, 9),
        (1, 3),
        (1, -3),
    ]
    actions = [
        make_action(
            action_id,
            user_id,
            "follow" if signed_target_id > 0 else "unfollow",
            other_user_id=abs(signed_target_id),
        )
        for action_id, (user_id, signed_target_id) in enumerate(requests)
    ]
    graph = social.follow_graph(
        spark, make_tables(user_actions=actions, accounts=ACCOUNTS)
    )
    assert collect_sorted(
        graph,
        "user_id",
        "other_user_id",
        "action_id",
        "is_mutual",
        "following_count",
        "follower_count",
    ) == [
        (1, 2, 2, True, 1, 2),
        (2, 1, 4, True, 1, 1),
        (3, 2, 5, False, 1, 2),
    ]


def test_feeds_use_exclusive_bounds_and_paginate_backward(spark, make_tables):
    def days_ago(days: int):
        return NOW - timedelta(days)

    input_dir = make_tables(
        accounts=ACCOUNTS,
        listens=[
            *(
                listen(2, 0, listened_at=days_ago(days))
                for days in (0, 1, 1, 2, 3, 7, 20, 30)
            ),
            listen(3, 0, listened_at=days_ago(8)),
        ],
        user_actions=[
            make_action(1, 1, "follow", other_user_id=2, created=days_ago(40)),
            make_action(2, 2, "pin", mbid="m", created=days_ago(2)),
            make_action(3, 1, "hide", ref_action_id=2),
            make_action(4, 3, "review", mbid="m", created=days_ago(1)),
            make_action(
                5,
                3,
                "get_listens",
                other_user_id=1,
                at_time=days_ago(30),
                until_time=days_ago(3),
            ),
        ],
    )
    age_in_days = "datediff(DATE '2025-02-10', {})".format
    feeds = social.following_listen_feeds(spark, input_dir)
    assert collect_sorted(feeds, "feed", age_in_days("listened_at")) == [
        ("brief", 1),
        ("brief", 2),
        *(("full", n) for n in (1, 2, 3)),
    ]
    timeline = social.activity_feed(spark, input_dir).filter("user_id = 1")
    assert collect_sorted(
        timeline, "rank", "kind", age_in_days("event_time"), "hidden"
    ) == [
        (1, "listen", 1, False),
        (2, "pin", 2, True),
        (3, "listen", 2, False),
        (4, "follow", 40, False),
    ]
    similar_users = spark.sql(
        "SELECT 1L user_id, 3L other_user_id, 1 rank, 0.5D similarity"
    )
    Store(spark, input_dir).publish(SIMILAR_USERS, similar_users)
    assert collect_sorted(
        social.feed_pages(spark, input_dir),
        "feed",
        "rank",
        "kind",
        age_in_days("event_time"),
    ) == [
        ("activity", 1, "listen", 7),
        ("activity", 2, "listen", 20),
        ("following", 1, "listen", 7),
        ("similar", 1, "listen", 8),
    ]


def test_year_end_is_exclusive_and_discoveries_account_for_prior_years(
    spark, make_tables
):
    votes = {"a": 1, "b": 1, "c": 2, "loud": 9}
    tags = [
        {"tag": tag, "votes": count, "is_genre": tag != "loud"}
        for tag, count in votes.items()
    ]
    input_dir = make_tables(
        listens=[listen(1, -1, "old"), listen(1, 366 * DAY_SECONDS, "new")]
        + [
            listen(1, 2 * DAY_SECONDS, "old"),
            listen(1, DAY_SECONDS, "new", release_mbid=ONE),
        ]
        * 4,
        recordings=[
            {"recording_mbid": "old"},
            {"recording_mbid": "new", "length_ms": 1125, "tags": tags},
        ],
        releases=[release(ONE, 1, ALBUM, "CD")],
        release_groups=[{"release_group_mbid": ALBUM, "first_year": 1999}],
        artists=[],
    )
    summary = year.year_listening_summary(spark, input_dir)
    data = Datasets(spark, input_dir)
    assert collect_sorted(summary, *summary.columns) == [(1, 8, 724.5, "Tuesday", 1)]
    assert collect_sorted(
        year_sections.listen_counts(data.listens, 2023), "listen_count"
    ) == [(1,)]
    assert collect_sorted(
        year_sections.top_weekday(data.listens, 2023), "top_weekday"
    ) == [("Sunday",)]
    assert collect_sorted(
        year_sections.listening_time(data.listens, data.recordings, 2023),
        "listening_seconds",
    ) == [(180,)]
    tracks = year.year_tracks(spark, input_dir)
    assert collect_sorted(tracks, "recording_mbid", "listen_count", "is_discovery") == [
        ("new", 4, True),
        ("old", 4, False),
    ]
    assert collect_sorted(
        year.year_release_years(spark, input_dir), "release_year", "listen_count"
    ) == [(1999, 4)]
    top_genres = collect_sorted(
        year.year_top_genres(spark, input_dir),
        "rank",
        "genre",
        "genre_count",
        "genre_percent",
    )
    assert top_genres == [(1, "c", 8, 50), (2, "a", 4, 25), (2, "b", 4, 25)]
