"""Artist radio: select similar artists and sample their recordings from a popularity band."""

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonearm.functions.ids import seeded_hash, sample_from_stratum
from tonearm.functions.lists import collect_in_order, or_empty
from tonearm.operators.actions import filter_valid_actions
from tonearm.operators.ranking import number_rows, top_k
from tonearm.operators.rows import first_by
from tonearm.operators.similarity.items import both_ways
from tonearm.operators.skew import explode_range, lookup, skew_safe_semi_join
from tonearm.sources.scratch import materialize

RADIO_NEIGHBORS = 100

# Maps each mode to (width of a slot's neighbor rank range, start of the first range).
ARTIST_RADIO_MODES = {"easy": (2, 0), "medium": (4, 3), "hard": (10, 10)}


def _mode_setting(index: int) -> Column:
    cases = " ".join(
        f"WHEN '{mode}' THEN {setting[index]}"
        for mode, setting in ARTIST_RADIO_MODES.items()
    )
    return F.expr(f"CASE label {cases} END")


def _radio_tracks(
    slot_artists: DataFrame, popularity: DataFrame, seed: int
) -> DataFrame:
    """Sample recordings for each slot from its artist's popularity band, in time proportional to the sample size.

    When an artist's recordings are ordered by listen count, a band is a contiguous range of row numbers. Row numbers
    are sampled from that range, and only those recordings are joined.
    """
    artist_recordings = materialize(
        skew_safe_semi_join(popularity, slot_artists, "artist_mbid")
    )
    numbered = number_rows(
        artist_recordings, ["artist_mbid"], ["listen_count", "mbid"], "number"
    )

    # The window stays small: it runs over distinct listen counts, and n listens give at most about sqrt(2n) of them.
    artist_window = Window.partitionBy("artist_mbid")
    preceding_count = F.sum("count").over(
        artist_window.orderBy("listen_count")
    ) - F.col("count")
    percent_rank = F.zeroifnull(
        F.try_divide(preceding_count, F.sum("count").over(artist_window) - 1)
    )
    histogram = (
        artist_recordings.groupBy("artist_mbid", "listen_count")
        .count()
        .withColumns({"fewer": preceding_count, "share": percent_rank})
    )

    slot_keys = ["action_id", "slot"]
    band_ranges = (
        slot_artists.join(histogram, "artist_mbid")
        .filter("share >= band_low AND share < band_high")
        .groupBy(*slot_keys, "artist_mbid", "item_count")
        .agg(F.min("fewer").alias("start"), F.sum("count").alias("size"))
        .withColumn("strata", F.least("size", "item_count"))
    )
    offset = sample_from_stratum(
        seed, slot_keys, F.col("stratum"), F.col("strata"), F.col("size")
    )
    return (
        explode_range(band_ranges, F.col("strata"), "stratum")
        .withColumn("number", F.col("start") + offset + 1)
        .join(numbered, ["artist_mbid", "number"])
        .groupBy(*slot_keys)
        .agg(
            collect_in_order("mbid", seeded_hash(seed, *slot_keys, "mbid")).alias(
                "recording_mbids"
            )
        )
    )


def answer_artist_radio(
    actions: DataFrame,
    artist_edges: DataFrame,
    artists: DataFrame,
    recordings_by_artist: DataFrame,
    seed: int,
) -> DataFrame:
    """Return one row per slot of each artist radio request, with an artist and a sample of their recordings.

    Slot 0 is the requested artist. Later slots sample from successively lower-ranked neighbors, so harder modes
    return less similar artists. Over-exposed artists are down-weighted, and artists are deduplicated per request.
    """
    requests = filter_valid_actions(actions, "artist_radio")
    damping_factors = artists.selectExpr("artist_mbid AS neighbor_mbid", "damping")
    edges_with_damping = skew_safe_semi_join(
        both_ways(artist_edges), requests, "mbid"
    ).join(damping_factors, "neighbor_mbid", "left")
    order = [F.expr("score * coalesce(damping, 1D)").desc(), "neighbor_mbid"]
    neighbors = materialize(
        top_k(edges_with_damping, ["mbid"], order, RADIO_NEIGHBORS).select(
            "mbid", "rank", "neighbor_mbid"
        )
    )

    slot, step = F.col("slot"), _mode_setting(0)
    rank_from = F.when(slot > 0, (slot - 1) * step + _mode_setting(1))
    sampled_rank = rank_from + F.pmod(seeded_hash(seed, "action_id", "slot"), step + 1)
    slots = explode_range(requests, F.col("item_target") + 1, "slot").withColumns(
        {"rank_from": rank_from, "rank_to": rank_from + step, "rank": sampled_rank}
    )
    candidates = slots.join(neighbors, ["mbid", "rank"], "left").selectExpr(
        "action_id",
        "slot",
        "if(slot = 0, mbid, neighbor_mbid) AS artist_mbid",
        "band_low",
        "band_high",
        "item_count",
    )
    slot_artists = materialize(
        first_by(
            candidates.filter("artist_mbid IS NOT NULL"),
            ["action_id", "artist_mbid"],
            ["slot"],
        )
    )
    return (
        lookup(
            slots,
            neighbors.groupBy("mbid").agg(F.max("rank").alias("neighbor_count")),
            "mbid",
        )
        .join(slot_artists, ["action_id", "slot"], "left")
        .join(
            _radio_tracks(slot_artists, recordings_by_artist, seed),
            ["action_id", "slot"],
            "left",
        )
        .selectExpr(
            "action_id",
            "slot",
            "rank_from",
            "rank_to",
            "neighbor_count",
            "artist_mbid",
            "recording_mbids",
        )
        .withColumns(
            {
                "neighbor_count": F.zeroifnull("neighbor_count"),
                "recording_mbids": or_empty("recording_mbids"),
            }
        )
    )
