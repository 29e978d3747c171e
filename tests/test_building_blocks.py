"""Tests for text functions, ranking, skew handling and their physical plans."""

import random
from contextlib import contextmanager

import pytest
from pyspark.sql import Window
from pyspark.sql import functions as F

from tests.odd_tables import SAMPLE_UUID
from tests.plain import names
from tests.support import assert_same_rows, get_physical_plan, collect_rows
from tonearm.functions import text
from tonearm.functions.ids import is_uuid
from tonearm.operators import ranking, skew
from tonearm.plans.catalog.jobs import release_dimension
from tonearm.plans.year.jobs import year_listens_per_day
from tonearm.sources.scratch import materialize
from tonearm.sources.tables import create_literal_table


@contextmanager
def settings(spark, values: dict[str, str]):
    for key, value in values.items():
        spark.conf.set(key, value)
    try:
        yield
    finally:
        for key in values:
            spark.conf.unset(key)


@pytest.fixture
def skewed(spark):
    """Yield a DataFrame with a third of its rows on one hot key.

    AQE partition coalescing is disabled so that shuffles do not collapse into a single task.
    """
    with settings(spark, {"spark.sql.adaptive.coalescePartitions.enabled": "false"}):
        yield spark.range(6000).selectExpr(
            "id", "if(id % 3 = 0, 0, id % 101) AS key", "hash(id) % 40 AS value"
        )


def test_normalization_handles_mixed_unicode_scripts(spark):
    rng = random.Random(0)
    samples = [
        "",
        "ΟΔΟΣ ΟΔΟΣ",
        *(
            "".join(rng.choices("aZ9_é́ßİΣﬁ①ｆ한が𝐛𠮷 \t -.!🎵", k=12))
            for _ in range(200)
        ),
    ]
    result_df = create_literal_table(
        spark, "text string", [{"text": sample} for sample in samples]
    ).withColumns(
        {
            "key": text.lookup_key("text", "text"),
            "cleaned": text.cleaned("text"),
            "trimmed": text.trimmed("text"),
            "grams": F.sort_array(text.trigrams("text")),
        }
    )
    expected = [
        {
            "text": sample,
            "key": names.build_lookup_key(sample, sample),
            "cleaned": names.clean(sample),
            "trimmed": sample.strip(),
            "grams": sorted(names.trigrams(sample)),
        }
        for sample in samples
    ]
    assert_same_rows(result_df, expected)


def test_is_uuid_accepts_only_valid_formats(spark):
    valid = [
        SAMPLE_UUID,
        SAMPLE_UUID.upper().replace("-", ""),
        f"{{{SAMPLE_UUID}}}",
        f"urn:uuid:{SAMPLE_UUID}",
    ]
    invalid = [
        "",
        SAMPLE_UUID[1:],
        SAMPLE_UUID + "0",
        SAMPLE_UUID + "\n",
        SAMPLE_UUID.replace("f", "g"),
    ]
    rows = [{"text": value, "valid": value in valid} for value in valid + invalid]
    assert_same_rows(
        create_literal_table(spark, "text string", rows).withColumn(
            "valid", is_uuid("text")
        ),
        rows,
    )


@pytest.mark.parametrize("keys", [[], ["key"]])
def test_row_numbers_and_running_counts_match_window_functions(skewed, keys):
    order = [F.desc("value"), "id"]
    window = Window.partitionBy(*keys).orderBy(*order)
    assert_same_rows(
        ranking.number_rows(skewed, keys, order, "n"),
        skewed.withColumn("n", F.row_number().over(window)),
    )
    is_even = F.expr("id % 2 = 0")
    counts_df = ranking.running_count(skewed, keys, order, is_even, "n")
    assert_same_rows(
        counts_df, skewed.withColumn("n", F.count_if(is_even).over(window))
    )


@pytest.mark.parametrize("ties", [False, True])
def test_top_k_with_totals_matches_window_functions(skewed, ties):
    order = [F.desc("value")] + ([] if ties else ["id"])
    k = F.col("key") % 5 + 30
    window = Window.partitionBy("key")
    expected_df = skewed.withColumns(
        {
            "rank": F.rank().over(window.orderBy(*order)),
            "total": F.sum("value").over(window),
        }
    )
    result_df = ranking.top_k_with_totals(
        skewed, ["key"], order, k, ["id"], {"total": F.col("value")}, ties
    )
    assert_same_rows(result_df, expected_df.filter(F.col("rank") <= k))


def test_top_k_applies_partial_limit_before_shuffle(skewed):
    assert "5000, Partial" in get_physical_plan(
        ranking.top_k(skewed, ["key"], ["id"], 5000)
    )


def test_group_totals_salt_the_hot_key(skewed):
    totals_df = skew.with_group_totals(
        skewed, ["key"], ["id"], {"total": F.col("value")}
    )
    assert_same_rows(
        totals_df,
        skewed.withColumn("total", F.sum("value").over(Window.partitionBy("key"))),
    )
    assert (
        skewed.groupBy("key", skew.salt_column(skewed, ["id"]))
        .count()
        .agg(F.max("count"))
        .first()[0]
        < 100
    )


def test_lookup_against_aggregate_uses_aqe_skew_join(spark):
    facts_df = spark.range(300_000, numPartitions=8).selectExpr(
        "md5(string(id)) AS load", "if(id % 3 = 0, 0, id) AS key"
    )
    skew_join_conf = {
        "spark.sql.autoBroadcastJoinThreshold": "-1",
        "spark.sql.adaptive.skewJoin.skewedPartitionFactor": "2",
        "spark.sql.adaptive.skewJoin.skewedPartitionThresholdInBytes": "1k",
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
    }
    with settings(spark, skew_join_conf):
        joined_df = skew.lookup(facts_df, facts_df.groupBy("key").count(), "key")
        assert joined_df.toArrow().num_rows == 300_000
        assert "skew=true" in get_physical_plan(joined_df)


def test_materialize_uses_session_checkpoint_dir(spark, tmp_path):
    session = spark.newSession()
    session.conf.set("spark.sql.legacy.setCommandRejectsSparkCoreConfs", "false")
    session.conf.set("spark.checkpoint.dir", str(tmp_path))
    assert all(
        str(tmp_path) in file for file in materialize(session.range(3)).inputFiles()
    )


def test_long_ranges_are_exploded_in_blocks(spark):
    sizes = [-1, 0, 1, skew.RANGE_BLOCK, 2 * skew.RANGE_BLOCK + 1]
    exploded_df = skew.explode_range(
        create_literal_table(spark, "size int", [{"size": size} for size in sizes]),
        F.col("size"),
        "n",
    )
    assert sorted(tuple(row.values()) for row in collect_rows(exploded_df)) == [
        (size, n) for size in sizes for n in range(size)
    ]


def test_scans_use_predicate_pushdown_and_column_pruning(spark, small_dir):
    plan = get_physical_plan(year_listens_per_day(spark, small_dir))
    assert "GreaterThanOrEqual(listened_at" in plan
    assert "ReadSchema: struct<user_id:bigint,listened_at:timestamp>" in plan
    assert "pixels" not in get_physical_plan(release_dimension(spark, small_dir))
