"""Co-occurrence scoring for pairs of items that share baskets, such as sessions or compilations.

The members table has the columns `owner`, `basket`, `item`, `amount` and `credit`. Two members of a basket contribute
twice the product of their amounts to their item pair. Each owner's contribution to a pair is capped, and only pairs
above a threshold are returned. If a member appears in several rows, its amounts are summed.

Baskets up to a fixed size are paired directly, which is linear in the input. Longer ones go through a prefix filter
on each item's owners (Chaudhuri, Ganti and Kaushik, ICDE 2006). Because of the cap, a pair needs some minimum of n
owners to exceed the threshold. For each item, the n - 1 owners with the longest baskets are therefore deferred, and
are evaluated only for pairs that can still pass given the other owners' contributions. The result is exact.
"""

from dataclasses import dataclass

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from tonearm.operators.ranking import top_k
from tonearm.operators.skew import lookup, repartition_for_compute, with_group_totals
from tonearm.sources.scratch import materialize

_BASKET = ["owner", "basket"]
_HOLDING = ["owner", "item"]
_PAIR = ["item0", "item1"]
_MEMBER = "struct(item, amount, credit)"


@dataclass(frozen=True)
class PairScoringRule:
    """Pair scoring parameters. `condition` is a SQL predicate that members `a` and `b` must satisfy to be paired."""

    cap: float
    threshold: float
    condition: str = "true"
    basket_size: int = 500

    @property
    def owners_needed(self) -> int:
        """The minimum number of owners required for a pair to exceed the threshold."""
        return int(self.threshold // self.cap) + 1


def score_pairs(members: DataFrame, rule: PairScoringRule) -> DataFrame:
    """Return the pairs `item0 < item1` whose `score` exceeds the threshold, with their `owner_count`.

    Pairs far outnumber members, so items with too few owners to pass are pruned before pairing. The rest are
    encoded as compact, order-preserving integer IDs until the threshold has been applied.
    """
    members = materialize(members)
    owner_counts = members.select(*_HOLDING).distinct().groupBy("item").count()
    eligible_items = (
        owner_counts.filter(F.col("count") * rule.cap > rule.threshold)
        .select("item")
        .orderBy("item")
    )
    item_ids = materialize(
        eligible_items.withColumn("number", F.monotonically_increasing_id())
    )
    encoded_members = (
        members.join(item_ids, "item")
        .withColumn("item", F.col("number"))
        .drop("number")
    )
    pairs = merge_contributions(*partial_contributions(encoded_members, rule), rule)
    for item_col in _PAIR:
        pairs = (
            pairs.withColumnRenamed(item_col, "number")
            .join(item_ids.toDF(item_col, "number"), "number")
            .drop("number")
        )
    return pairs.select(*_PAIR, "score", "owner_count")


def partial_contributions(
    members: DataFrame, rule: PairScoringRule
) -> tuple[DataFrame, DataFrame]:
    """Return per-owner partial results: capped contributions from short baskets, and the members of long baskets."""
    members = materialize(members)
    long_baskets = (
        members.groupBy(*_BASKET).count().filter(F.col("count") > rule.basket_size)
    )
    if long_baskets.isEmpty():
        short_members = members
        long_members = members.limit(0)
    else:
        short_members, long_members = (
            lookup(members, long_baskets, _BASKET, how)
            for how in ("left_anti", "left_semi")
        )
        long_members = materialize(_sum_member_amounts(long_members))
    baskets = (
        _sum_member_amounts(repartition_for_compute(short_members, *_BASKET))
        .groupBy(*_BASKET)
        .agg(F.expr(f"collect_list({_MEMBER}) AS members"))
    )
    return (
        _cap_owner_weights(
            _pair_lists(baskets.withColumn("partners", F.col("members")), rule), rule
        ),
        long_members,
    )


def merge_contributions(
    contributions: DataFrame, long_members: DataFrame, rule: PairScoringRule
) -> DataFrame:
    """Add long-basket contributions to the candidate pairs, then sum over owners and apply the threshold."""
    if not long_members.isEmpty():
        deferred_owners = select_deferred_owners(long_members, rule)
        tiled_weights = _pair_in_tiles(
            long_members.join(deferred_owners, _HOLDING, "left_anti"), rule
        )
        partial_weights = materialize(
            _cap_owner_weights(contributions.unionByName(tiled_weights), rule)
        )
        contributions = _cap_owner_weights(
            partial_weights.unionByName(
                _deferred_contributions(
                    partial_weights, long_members, deferred_owners, rule
                )
            ),
            rule,
        )
    return (
        contributions.groupBy(*_PAIR)
        .agg(F.sum("weight").alias("score"), F.count("*").alias("owner_count"))
        .filter(F.col("score") > rule.threshold)
    )


def select_deferred_owners(long_members: DataFrame, rule: PairScoringRule) -> DataFrame:
    """Select each item's highest-cost owners, too few to exceed the threshold alone. `cost` is unique per owner."""
    max_basket_sizes = (
        long_members.groupBy(*_BASKET)
        .count()
        .groupBy("owner")
        .agg(F.max("count").alias("longest"))
    )
    owner_items = lookup(
        long_members.select(*_HOLDING).distinct(), max_basket_sizes, "owner", "inner"
    )
    owner_costs = owner_items.select(
        *_HOLDING, F.struct("longest", "owner").alias("cost")
    )
    return materialize(
        top_k(owner_costs, ["item"], [F.desc("cost")], rule.owners_needed - 1).drop(
            "rank"
        )
    )


def _sum_member_amounts(members: DataFrame) -> DataFrame:
    return members.groupBy(*_BASKET, "item", "credit").agg(
        F.sum("amount").alias("amount")
    )


def _compute_pair_weights(member_pairs: DataFrame, rule: PairScoringRule) -> DataFrame:
    return member_pairs.filter(rule.condition).selectExpr(
        "owner",
        "least(a.item, b.item) AS item0",
        "greatest(a.item, b.item) AS item1",
        "2D * a.amount * b.amount AS weight",
    )


def _pair_lists(df: DataFrame, rule: PairScoringRule) -> DataFrame:
    """Generate weighted pairs from the two bounded array columns `members` and `partners`."""
    exploded = df.selectExpr("owner", "partners", "explode(members) AS a")
    return _compute_pair_weights(
        exploded.selectExpr("owner", "a", "explode(partners) AS b").filter(
            "a.item < b.item"
        ),
        rule,
    )


def _cap_owner_weights(weights: DataFrame, rule: PairScoringRule) -> DataFrame:
    return weights.groupBy("owner", *_PAIR).agg(
        F.least(F.sum("weight"), F.lit(float(rule.cap))).alias("weight")
    )


def _pair_in_tiles(members: DataFrame, rule: PairScoringRule) -> DataFrame:
    """Pair the non-deferred members of long baskets by self-joining tiles of bounded size."""
    members_with_size = with_group_totals(
        members, _BASKET, ["item"], {"size": F.lit(1)}
    )
    tiles = (
        members_with_size.withColumn("tiles", F.ceil(F.col("size") / rule.basket_size))
        .groupBy(
            *_BASKET, "tiles", F.expr("pmod(xxhash64(item, credit), tiles) AS tile")
        )
        .agg(F.expr(f"collect_list({_MEMBER}) AS members"))
        .selectExpr(
            *_BASKET, "members", "tile", "explode(sequence(0, tiles - 1)) AS other_tile"
        )
    )
    partner_tiles = tiles.selectExpr(
        *_BASKET, "members AS partners", "other_tile AS tile", "tile AS other_tile"
    )
    join_keys = [*_BASKET, "tile", "other_tile"]
    return _pair_lists(
        repartition_for_compute(tiles, *join_keys).join(
            repartition_for_compute(partner_tiles, *join_keys), join_keys
        ),
        rule,
    )


def _deferred_contributions(
    contributions: DataFrame,
    long_members: DataFrame,
    deferred_owners: DataFrame,
    rule: PairScoringRule,
) -> DataFrame:
    """Compute deferred owners' contributions to the pairs that can still exceed the threshold.

    An item is deferred for all its owners at or above a cost cutoff. The item with the lower cutoff, the `lead`,
    is therefore deferred for every owner of the pair that has not been evaluated yet.
    """
    deferred_stats = deferred_owners.groupBy("item").agg(F.count("*"), F.min("cost"))
    candidate_pairs = (
        contributions.groupBy(*_PAIR)
        .agg(F.sum("weight").alias("score"))
        .transform(
            lookup, deferred_stats.toDF("item0", "owners0", "cost0"), "item0", "inner"
        )
        .transform(
            lookup, deferred_stats.toDF("item1", "owners1", "cost1"), "item1", "inner"
        )
        .filter(f"score + least(owners0, owners1) * {rule.cap} > {rule.threshold}")
        .selectExpr(
            "if(cost0 <= cost1, item0, item1) AS lead",
            "if(cost0 <= cost1, item1, item0) AS other",
        )
    )
    lead_members = long_members.join(deferred_owners, _HOLDING, "left_semi").selectExpr(
        *_BASKET, "item AS lead", f"{_MEMBER} AS a"
    )
    other_members = long_members.selectExpr(
        *_BASKET, "item AS other", f"{_MEMBER} AS b"
    )
    return _compute_pair_weights(
        candidate_pairs.join(lead_members, "lead").join(
            other_members, [*_BASKET, "other"]
        ),
        rule,
    )
