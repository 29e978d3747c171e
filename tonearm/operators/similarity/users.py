"""User similarity, measured as the Pearson correlation of play counts over all recordings.

With n recordings, a user's total S and sum of squares T, and two users' dot product P, the correlation is
(n P - S S') / sqrt((n T - S S) (n T' - S' S')), so only played recordings need to be stored.

A self-join on recording would emit every pair of a popular recording's listeners. Instead, users are partitioned
into bounded blocks. Each task multiplies pairs of blocks as matrices and emits only each user's top k neighbors.
"""

import math
from dataclasses import dataclass

import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tonearm.functions.ids import seeded_hash
from tonearm.operators.ranking import top_k
from tonearm.operators.similarity.correlation import (
    NEIGHBOR_SCHEMA,
    RANKING_SCALE,
    correlate,
)
from tonearm.operators.skew import (
    lookup,
    meet_in_cells,
    repartition_for_compute,
    with_group_totals,
    skew_safe_semi_join,
)
from tonearm.session import task_count
from tonearm.sources.scratch import materialize

NEIGHBORS = 25
MIN_LISTENS = 50


@dataclass(frozen=True)
class BlockLimits:
    """Per-task size limits: `users` and `entries` per block, users per `tile`, and entries per `vector`."""

    users: int = 32_768
    entries: int = 8_000_000
    tile: int = 1024
    vector: int = 200_000


class Tastes:
    """Sparse play count vectors for all users with more than `min_listens` mapped listens."""

    def __init__(
        self,
        listens: DataFrame,
        min_listens: int = MIN_LISTENS,
        limits: BlockLimits = BlockLimits(),
    ):
        self.limits = limits
        counts = (
            listens.filter("recording_mbid <> ''")
            .groupBy("user_id", "recording_mbid")
            .count()
        )
        count = F.col("count").cast("double")
        moments = {"total": count, "squares": count * count, "played": F.lit(1)}
        counts = with_group_totals(counts, ["user_id"], ["recording_mbid"], moments)
        counts = materialize(counts.filter(F.col("total") > min_listens))

        items = materialize(
            counts.groupBy("recording_mbid")
            .agg(
                F.expr("count(*) AS audience"),
                F.expr("sum(1 / played) AS users"),
                F.expr("max(played) AS longest"),
            )
            .withColumn("item", F.monotonically_increasing_id())
        )
        sizes = items.selectExpr(
            "count(*)", "bigint(round(sum(users)))", "sum(audience)", "max(longest)"
        ).first()
        self.recording_count, self.user_count, self.entry_count, max_vector_length = (
            size or 0 for size in sizes
        )
        self.has_long_vectors = max_vector_length > limits.vector

        # Single-listener recordings contribute to no dot product, and correlation is undefined for constant vectors.
        self.entries = (
            counts.join(items.filter("audience > 1"), "recording_mbid")
            .withColumn(
                "variance", F.expr(f"{self.recording_count} * squares - total * total")
            )
            .filter("variance > 0")
            .selectExpr(
                "user_id",
                "total",
                "sqrt(variance) AS deviation",
                "item",
                "recording_mbid",
                "double(count) AS count",
                f"played > {limits.vector} AS is_long",
            )
        )

    def block_count(self, users_per_block: int) -> int:
        """Return the number of blocks needed to stay within `users_per_block` and the entry limit on average."""
        return max(
            1,
            math.ceil(self.user_count / users_per_block),
            math.ceil(self.entry_count / self.limits.entries),
        )

    def vectors(self) -> DataFrame:
        """Return one sparse vector row per user, excluding vectors longer than `limits.vector`."""
        return (
            self.entries.filter("NOT is_long")
            .groupBy("user_id", "total", "deviation")
            .agg(F.expr("collect_list(struct(item, count)) AS entries"))
            .selectExpr(
                "user_id",
                "total",
                "deviation",
                "entries.item AS items",
                "entries.count AS counts",
            )
        )

    def correlate_cells(
        self, left: DataFrame, right: DataFrame, cell_count: int, k: int
    ) -> DataFrame:
        """Return each user's top `k` neighbors per `cell`, plus all pairs that involve a long vector."""
        recording_count = self.recording_count
        tile_size = self.limits.tile

        def correlate_blocks(left_block: pa.Table, right_block: pa.Table) -> pa.Table:
            return correlate(left_block, right_block, recording_count, k, tile_size)

        pairs = meet_in_cells(
            left, right, cell_count, correlate_blocks, NEIGHBOR_SCHEMA
        )
        return (
            pairs.unionByName(self._long_vector_pairs().distinct())
            if self.has_long_vectors
            else pairs
        )

    def _long_vector_pairs(self) -> DataFrame:
        """Correlate the few oversized vectors with all others, using a join to avoid collecting them into arrays."""
        long_entries = self.entries.filter("is_long").alias("a")
        all_entries = self.entries.alias("b")
        similarity = f"({self.recording_count} * dot - a.total * b.total) / (a.deviation * b.deviation)"
        return (
            long_entries.join(
                all_entries, F.expr("a.item = b.item AND a.user_id <> b.user_id")
            )
            .groupBy(
                "a.user_id",
                "a.total",
                "a.deviation",
                "b.user_id",
                "b.total",
                "b.deviation",
            )
            .agg(F.expr("sum(a.count * b.count) AS dot"))
            .selectExpr(
                "stack(2, a.user_id, b.user_id, b.user_id, a.user_id) AS (user_id, other_user_id)",
                f"{similarity} AS similarity",
            )
            .filter("similarity >= 0")
        )


def _top_k_neighbors(pairs: DataFrame, k: int) -> DataFrame:
    order = [F.floor(F.col("similarity") * RANKING_SCALE + 0.5).desc(), "other_user_id"]
    return top_k(pairs, ["user_id"], order, k).select(
        "user_id", "other_user_id", "rank", "similarity"
    )


def similar_users(user_vectors: Tastes, k: int = NEIGHBORS) -> DataFrame:
    """Find each user's exact `k` nearest neighbors by comparing all block pairs. Cost is quadratic in the user count."""
    # Each vector is shuffled once per block, so use only enough blocks to fit in memory and keep all cores busy.
    blocks_for_parallelism = min(
        math.isqrt(8 * task_count(user_vectors.entries.sparkSession)),
        user_vectors.block_count(user_vectors.limits.tile),
    )
    block_count = max(
        user_vectors.block_count(user_vectors.limits.users), blocks_for_parallelism
    )
    vectors = user_vectors.vectors().withColumns(
        {"scene": F.lit(0), "blocks": F.lit(block_count)}
    )
    return _top_k_neighbors(
        user_vectors.correlate_cells(
            *_block_pairs(vectors), math.comb(block_count + 1, 2), k
        ),
        k,
    )


def neighbors_of(
    user_vectors: Tastes, users: DataFrame, k: int = NEIGHBORS
) -> DataFrame:
    """Compute `similar_users` for the given `user_id`s only. Cost scales with query users times total users."""
    vectors = materialize(user_vectors.vectors())
    block_count = user_vectors.block_count(user_vectors.limits.users)
    query_vectors = materialize(skew_safe_semi_join(vectors, users, "user_id"))
    query_block_count = max(
        query_vectors.agg(_blocks_needed(user_vectors.limits, F.size("items"))).first()[
            0
        ],
        1,
    )

    def assign_cells(
        df: DataFrame, side_col: str, side_count: int, other_col: str, other_count: int
    ) -> DataFrame:
        block_exprs = (
            f"pmod(xxhash64(user_id), {side_count}) AS {side_col}",
            f"explode(sequence(0, {other_count - 1})) AS {other_col}",
        )
        return df.selectExpr("*", *block_exprs).withColumn(
            "cell", F.col("asking") * block_count + F.col("asked")
        )

    left = assign_cells(
        query_vectors, "asking", query_block_count, "asked", block_count
    )
    right = assign_cells(vectors, "asked", block_count, "asking", query_block_count)
    pairs = user_vectors.correlate_cells(
        left, right, query_block_count * block_count, k
    )
    return _top_k_neighbors(skew_safe_semi_join(pairs, users, "user_id").distinct(), k)


def _blocks_needed(limits: BlockLimits, length: Column) -> Column:
    """Return an aggregate expression for the number of blocks needed to hold vectors of the given lengths."""
    return F.ceil(
        F.greatest(F.count("*") / limits.users, F.sum(length) / limits.entries)
    ).alias("blocks")


def _block_pairs(vectors: DataFrame) -> tuple[DataFrame, DataFrame]:
    """Hash-partition each bucket (`scene`) into `blocks` blocks and assign a `cell` to every block pair."""
    with_block = vectors.withColumn("block", F.pmod(F.xxhash64("user_id"), "blocks"))
    left = with_block.selectExpr("*", "explode(sequence(block, blocks - 1)) AS other")
    right = with_block.selectExpr("*", "explode(sequence(0, block)) AS other")
    return (
        left.withColumn("cell", F.xxhash64("scene", "block", "other")),
        right.withColumn("cell", F.xxhash64("scene", "other", "block")),
    )


def similar_users_approx(
    user_vectors: Tastes,
    seed: int,
    k: int = NEIGHBORS,
    threshold: float = 0.3,
    recall: float = 0.9,
) -> DataFrame:
    """Find each user's approximate `k` nearest neighbors by locality-sensitive hashing, with exact similarities.

    Recordings are sampled per user with probability proportional to squared play count. All users share the same
    random numbers (Moulton and Jiang, "Maximally Consistent Sampling", 2018), so two users with correlation r sample
    the same recording with probability about r * r / 2 or more, regardless of how many others there are. Enough
    samples are drawn for a pair at `threshold` to collide with probability `recall`. All users who sampled a recording
    are compared, in blocks if there are many, and rarely sampled recordings share a bucket (`scene`).
    """
    sample_count = math.ceil(math.log(1 - recall) / math.log(1 - threshold**2 / 2))
    bucket_count = (
        user_vectors.block_count(max(user_vectors.limits.tile // 8, 1)) * sample_count
    )
    uniform = (
        F.shiftrightunsigned(seeded_hash(seed, "recording_mbid", "draw_no"), 12) + 0.5
    ) / 2**52
    samples = (
        repartition_for_compute(user_vectors.entries.filter("NOT is_long"), "user_id")
        .withColumn("draw_no", F.explode(F.lit(list(range(sample_count)))))
        .groupBy("user_id", "draw_no")
        .agg(
            F.max_by(
                F.xxhash64("recording_mbid"),
                F.log(uniform) / (F.col("count") * F.col("count")),
            ).alias("drawn")
        )
    )
    user_buckets = samples.select(
        "user_id", F.pmod("drawn", F.lit(bucket_count)).alias("scene")
    ).distinct()
    vectors = materialize(user_vectors.vectors().withColumn("length", F.size("items")))
    user_buckets = materialize(
        user_buckets.join(vectors.select("user_id", "length"), "user_id")
    )
    blocks_per_bucket = user_buckets.groupBy("scene").agg(
        _blocks_needed(user_vectors.limits, F.col("length"))
    )
    assignments = lookup(
        user_buckets.drop("length"), blocks_per_bucket, "scene", "inner"
    )
    pairs = user_vectors.correlate_cells(
        *_block_pairs(assignments.join(vectors, "user_id")),
        bucket_count // sample_count,
        k,
    )
    return _top_k_neighbors(pairs.distinct(), k)


def top_user_pairs(
    neighbors: DataFrame, accounts: DataFrame, size: int = 200
) -> DataFrame:
    """Return the most similar pairs of existing users, deduplicated, with similarity rounded to three decimals."""
    names = accounts.select("user_id", "user_name")
    pairs = (
        neighbors.join(names, "user_id")
        .join(names.toDF("other_user_id", "other_name"), "other_user_id")
        .groupBy(
            F.least("user_name", "other_name").alias("user_name0"),
            F.greatest("user_name", "other_name").alias("user_name1"),
        )
        .agg(F.round(F.max("similarity"), 3).alias("similarity"))
    )
    ranked = top_k(pairs, [], [F.desc("similarity"), "user_name0", "user_name1"], size)
    return ranked.select("rank", "user_name0", "user_name1", "similarity")
