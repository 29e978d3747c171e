"""Tests for sessionization and similarity, using listen histories built to exercise hot-key code paths."""

import random
from collections import Counter
from itertools import combinations

import numpy as np
import pytest

from tests.odd_tables import listen
from tests.support import (
    assert_same_rows,
    run_reference_query,
    group_rows,
    collect_rows,
    stop,
)
from tonearm.operators.similarity import cooccurrence, items
from tonearm.operators.similarity.cooccurrence import PairScoringRule, score_pairs
from tonearm.operators.similarity.users import (
    BlockLimits,
    Tastes,
    neighbors_of,
    similar_users,
    similar_users_approx,
)
from tonearm.plans.datasets import TASTE_DAYS, Datasets
from tonearm.plans.similarity import jobs
from tonearm.sources import schemas
from tonearm.sources.store import Store
from tonearm.sources.tables import create_literal_table


@pytest.fixture
def restless_dir(make_tables) -> str:
    """Build histories that span midnight and the Unix epoch, with many duplicates and tiny or negative durations."""
    rng = random.Random(1)
    lengths_ms = [None, 0, 20_000, 30_999, 31_000, 200_000, 200_000, -400_000]
    recordings = [
        {
            "recording_mbid": f"r{i}",
            "length_ms": length_ms,
            "credits": [
                {"artist_mbid": f"a{i % 5}", "join_phrase": "ft."},
                {"artist_mbid": f"a{i}"},
            ][i % 2 :],
        }
        for i, length_ms in enumerate(lengths_ms)
    ]
    listens = []
    for user in range(8):
        offset_seconds = -1_704_067_200 - 3000 if user == 0 else 86_400 - 3000
        for _ in range(150):
            offset_seconds += rng.choice(
                [0, 0.5, 25, 170, 200, 200, 480, 500, 501, 83_000]
            )
            listens += [
                listen(user, offset_seconds, f"r{rng.randrange(9)}", artist_credit_id=1)
            ] * rng.choice([1, 1, 2, 4])
    return make_tables(listens=listens, recordings=recordings, track_texts=[])


def test_expanding_credits_after_sessionization_counts_every_track_artist(
    spark, make_tables
):
    credits = {"duet": ["a", "b"], "solo": ["c"]}
    recordings = [
        {
            "recording_mbid": mbid,
            "credits": [{"artist_mbid": artist} for artist in artists],
        }
        for mbid, artists in credits.items()
    ]
    plays = enumerate(["duet", "solo", "solo"])
    listens = [
        listen(user, 180 * position, mbid, artist_credit_id=1)
        for position, mbid in plays
        for user in range(6)
    ]
    datasets = Datasets(spark, make_tables(listens=listens, recordings=recordings))
    for expand_after_sessions, expected_pairs in (
        (False, {("b", "c")}),
        (True, {("a", "c"), ("b", "c")}),
    ):
        edges_df = items.similar_artists(
            datasets.listens,
            datasets.recordings,
            items.SessionSimilarityConfig(),
            expand_after_sessions,
        )
        assert (
            set(group_rows(collect_rows(edges_df), "mbid0", "mbid1")) == expected_pairs
        )


@pytest.mark.parametrize("heavy_owners", [1, 4])
def test_large_baskets_are_scored_exactly_without_full_self_join(spark, heavy_owners):
    rng = random.Random(heavy_owners)
    members = [
        {
            "owner": owner,
            "basket": basket,
            "item": item,
            "amount": rng.choice([0.25, 1, 2]),
            "credit": item % 7,
        }
        for owner in range(30)
        for basket in range(4)
        for item in rng.sample(
            range(40), 30 if owner < heavy_owners and basket < 2 else 5
        )
    ]
    weights = Counter()
    scores = Counter()
    owner_counts = Counter()
    for (owner, _), basket in group_rows(members, "owner", "basket").items():
        for a, b in combinations(sorted(basket, key=lambda member: member["item"]), 2):
            if a["credit"] != b["credit"]:
                weights[owner, (a["item"], b["item"])] += 2 * a["amount"] * b["amount"]
    for (_, pair), weight in weights.items():
        scores[pair] += min(weight, 5.0)
        owner_counts[pair] += 1
    expected = [
        {"item0": a, "item1": b, "score": score, "owner_count": owner_counts[a, b]}
        for (a, b), score in scores.items()
    ]

    members_df = create_literal_table(
        spark, "owner int, basket int, item int, amount double, credit int", members
    )
    scored_df = score_pairs(
        members_df,
        PairScoringRule(
            cap=5, threshold=10, condition="a.credit <> b.credit", basket_size=6
        ),
    )
    assert_same_rows(scored_df, [pair for pair in expected if pair["score"] > 10])


def test_oversized_basket_of_shared_items_is_deferred_to_lookup(spark):
    oversized_basket = [{"owner": 0, "item": item} for item in range(60)]
    other_members = [
        {"owner": owner + item // 4 * 2, "item": item}
        for owner in (1, 2)
        for item in range(60)
    ]
    members_df = create_literal_table(
        spark, "owner int, item int", oversized_basket + other_members
    )
    members_df = members_df.selectExpr(
        "*", "0 AS basket", "2D AS amount", "0 AS credit"
    )
    rule = PairScoringRule(cap=5, threshold=10, basket_size=3)
    assert_same_rows(
        cooccurrence.select_deferred_owners(members_df, rule)
        .filter("owner = 0")
        .drop("cost"),
        oversized_basket,
    )
    pairs = [(a, b) for a, b in combinations(range(60), 2) if a // 4 == b // 4]
    expected = [
        {"item0": a, "item1": b, "score": 15.0, "owner_count": 3} for a, b in pairs
    ]
    assert_same_rows(score_pairs(members_df, rule), expected)


def test_sharded_history_job_resumes_after_interruption_with_same_result(
    spark, data_dir, out, monkeypatch
):
    with monkeypatch.context() as patch, pytest.raises(InterruptedError):
        patch.setattr(cooccurrence, "merge_contributions", stop)
        jobs.history_similar_recordings(spark, data_dir, out, shards=3)
    monkeypatch.setattr(cooccurrence, "partial_contributions", stop)
    resumed_df = jobs.history_similar_recordings(spark, data_dir, out, shards=3)
    assert_same_rows(
        resumed_df, run_reference_query(data_dir, "history_similar_recordings")
    )


def test_merge_edge_scores_upserts_by_edge_and_algorithm(spark):
    def upsert_scores(algorithm: str, run_number: int, **scores: int):
        edges = [
            {"mbid0": edge[0], "mbid1": edge[1], "score": score}
            for edge, score in scores.items()
        ]
        return jobs.merge_edge_scores(
            store,
            create_literal_table(
                spark, "mbid0 string, mbid1 string, score long", edges
            ),
            algorithm,
            run_number,
        )

    store = Store(spark)
    upsert_scores("short", 1, ab=1, ac=2)
    upsert_scores("long", 2, ab=3)
    for _ in range(2):
        stored_rows = {
            tuple(row.values()) for row in collect_rows(upsert_scores("short", 3, ab=4))
        }
        assert stored_rows == {
            ("a", "b", "short", 4, 3),
            ("a", "c", "short", 2, 1),
            ("a", "b", "long", 3, 2),
        }


@pytest.mark.parametrize(
    "limits",
    [BlockLimits(), BlockLimits(users=16, tile=4, vector=25)],
    ids=["one block", "many blocks"],
)
def test_user_similarity_equals_pearson_correlation(spark, limits):
    rng = np.random.default_rng(2)
    counts = rng.poisson(4 / np.arange(1, 301), (70, 300))
    counts[:2] = rng.poisson(1, (2, 300))
    counts[60:] = counts[59]
    counts[5] = 0
    counts[5, 7] = 3
    rows = [
        listen(int(user), 0, f"r{item}")
        for user, item in zip(*counts.nonzero())
        for _ in range(counts[user, item])
    ]
    active_users = np.flatnonzero(counts.sum(axis=1) > 5)
    correlation = np.corrcoef(counts[active_users][:, counts[active_users].any(axis=0)])
    expected = []
    for user, similarities in zip(active_users.tolist(), correlation.tolist()):
        neighbors = [
            (other_user, similarity)
            for other_user, similarity in zip(active_users.tolist(), similarities)
            if other_user != user and similarity >= 0
        ]
        for rank, (other_user, similarity) in enumerate(
            sorted(neighbors, key=lambda x: (-round(x[1], 9), x[0]))[:6], 1
        ):
            expected.append(
                {
                    "user_id": user,
                    "other_user_id": other_user,
                    "rank": rank,
                    "similarity": similarity,
                }
            )
    user_vectors = Tastes(
        create_literal_table(spark, schemas.LISTENS, rows), min_listens=5, limits=limits
    )
    assert_same_rows(similar_users(user_vectors, k=6), expected)
    subset_df = neighbors_of(user_vectors, spark.range(40).toDF("user_id"), k=6)
    assert_same_rows(subset_df, [row for row in expected if row["user_id"] < 40])


@pytest.mark.parametrize(
    "rows", [[], [listen(1, 0), listen(2, 0)]], ids=["no users", "constant vectors"]
)
def test_undefined_correlations_give_no_neighbors(spark, rows):
    assert similar_users(
        Tastes(create_literal_table(spark, schemas.LISTENS, rows), min_listens=0)
    ).isEmpty()


def test_approximate_neighbors_have_exact_scores_and_high_recall(spark, data_dir):
    assert_good_approximation(
        Tastes(
            Datasets(spark, data_dir).recent_listens(TASTE_DAYS),
            limits=BlockLimits(tile=8),
        )
    )


@pytest.mark.parametrize("hit_plays", [0, 12], ids=["even tastes", "one hit"])
def test_approximate_neighbors_in_dense_clusters(spark, hit_plays):
    rng = random.Random(12)
    rows = [
        listen(user, 0, recording)
        for user in range(900)
        for recording in [f"{user % 3}-{n}" for n in rng.sample(range(40), 12)]
        + ["hit"] * rng.randint(0, hit_plays)
    ]
    assert_good_approximation(
        Tastes(
            create_literal_table(spark, schemas.LISTENS, rows), 0, BlockLimits(tile=128)
        )
    )


def test_similar_user_pairs_are_found_at_scale_despite_different_top_recordings(spark):
    shared_mbid_expr = "concat('twins ', id DIV 2, ' ', number)"
    favorite_mbid_expr = "string(pmod(xxhash64(id, number DIV 2), 5000))"
    plays_df = spark.range(16_000).selectExpr(
        "id", "explode(sequence(0, 55)) AS number"
    )
    listens_df = plays_df.selectExpr(
        "id AS user_id",
        f"if(number < 40, {shared_mbid_expr}, {favorite_mbid_expr}) AS recording_mbid",
    )
    neighbors_df = similar_users_approx(Tastes(listens_df), seed=1)
    assert (
        neighbors_df.filter(
            "user_id DIV 2 = other_user_id DIV 2 AND similarity >= 0.3"
        ).count()
        >= 0.99 * 16_000
    )


def test_neighbors_are_derived_only_from_stored_edges(spark, make_tables, out):
    edges_df = spark.sql(
        "VALUES ('a', 'b', 5L), ('a', 'old', 9L), ('b', 'old', 1L) AS edges(mbid0, mbid1, score)"
    )
    for algorithm in ("short", "long"):
        jobs.merge_edge_scores(Store(spark, out), edges_df, algorithm, 1)
    input_dir = make_tables(
        recordings=[{"recording_mbid": "new", "name": "Song", "old_mbids": ["old"]}]
    )
    (row,) = collect_rows(
        jobs.neighbors_by_algorithm(spark, input_dir, out, ["a"], "long", count=1)
    )
    assert tuple(row.values()) == ("long", "a", 1, "old", 9, "new", "Song", None)


def assert_good_approximation(user_vectors: Tastes) -> None:
    approx_neighbors = group_rows(
        collect_rows(similar_users_approx(user_vectors, seed=1)),
        "user_id",
        "other_user_id",
    )
    exact_neighbors = group_rows(
        collect_rows(similar_users(user_vectors, k=1000)), "user_id", "other_user_id"
    )
    for pair, (row,) in approx_neighbors.items():
        assert row["similarity"] == pytest.approx(
            exact_neighbors[pair][0]["similarity"]
        )
    strong_pairs = [
        pair
        for pair, (row,) in exact_neighbors.items()
        if row["rank"] <= 25 and row["similarity"] >= 0.3
    ]
    assert (
        sum(pair in approx_neighbors for pair in strong_pairs)
        >= 0.9 * len(strong_pairs)
        > 0
    )
