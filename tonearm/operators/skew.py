"""Skew-resistant joins and aggregations for data with hot keys."""

from collections.abc import Callable, Mapping, Sequence

import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonearm.session import task_count

MAX_SALT_BITS = 10
MAX_TASK_WAVES = 64
RANGE_BLOCK = 10_000
SIEVE_WORDS = 1 << 20


def salt_column(df: DataFrame, salt_by: Sequence[Column | str]) -> Column:
    """Return a salt that distributes a group evenly across tasks. It is deterministic, so task retries are safe."""
    # Unlike modulo, a bitmask is non-nullable, so joins on it add no null filter that would prevent shuffle reuse.
    salt_bits = min(task_count(df.sparkSession).bit_length() + 2, MAX_SALT_BITS)
    return F.xxhash64(*salt_by).bitwiseAND(2**salt_bits - 1)


def lookup(
    facts: DataFrame, keyed: DataFrame, on: str | list[str], how: str = "left"
) -> DataFrame:
    """Join possibly skewed `facts` to a table that was already grouped or joined on the join key.

    Adaptive query execution splits a skewed partition only if both sides come directly from a shuffle. Without the
    rebalance hint, `keyed` would keep its partitioning and force all rows for a hot key into one task.
    """
    return facts.join(keyed.hint("rebalance"), on, how)


def salted_left_join(
    facts: DataFrame, keyed: DataFrame, key: str, salt_by: str
) -> DataFrame:
    """Left join on a string `key` that is often null in `facts`, salting null keys to avoid skew."""
    # Real keys are prefixed with "+" and a stringified hash never is, so salted null keys cannot match.
    salted_key = F.coalesce(
        F.concat(F.lit("+"), key), F.xxhash64(salt_by).cast("string")
    )
    return facts.join(
        keyed.withColumnRenamed(key, "_key"),
        salted_key == F.concat(F.lit("+"), "_key"),
        "left",
    ).drop("_key")


def skew_safe_semi_join(df: DataFrame, other: DataFrame, *keys: str) -> DataFrame:
    """Return the rows of `df` whose key occurs in `other`, tolerating skew on either side."""
    return lookup(df, other.select(*keys).distinct(), list(keys), "left_semi")


def bloom_prefilter(
    df: DataFrame, other: DataFrame, *keys: str, how: str = "left_semi"
) -> DataFrame:
    """Keep rows whose key occurs in `other`, plus some false positives. `left_anti` returns the complement.

    Each key in `other` sets a bit in a bitmap of at most `SIEVE_WORDS` rows, which is broadcast to avoid shuffling `df`.
    """

    def hash_to_bit(*columns: Column | str) -> tuple[Column, Column]:
        key_hash = F.xxhash64(*columns)
        bit_mask = F.call_function(
            "shiftleft", F.lit(1).cast("long"), key_hash.bitwiseAND(63).cast("int")
        )
        return F.shiftright(key_hash, 6).bitwiseAND(SIEVE_WORDS - 1), bit_mask

    word_index, bit_mask = hash_to_bit(
        *(F.col(key).try_cast(df.schema[key].dataType) for key in keys)
    )
    bitmap = other.groupBy(word_index.alias("_word")).agg(
        F.bit_or(bit_mask).alias("_bits")
    )
    word_index, bit_mask = hash_to_bit(*keys)
    return df.join(
        F.broadcast(bitmap),
        (word_index == F.col("_word")) & (F.col("_bits").bitwiseAND(bit_mask) != 0),
        how,
    )


def with_group_totals(
    df: DataFrame,
    keys: Sequence[str],
    salt_by: Sequence[str],
    totals: Mapping[str, Column],
    agg_func: Callable[[Column | str], Column] = F.sum,
) -> DataFrame:
    """Add group sums (or maxima or minima) to each row using a salted two-stage aggregation. Keys must not be null."""
    salted = df.withColumn("_salt", salt_column(df, salt_by))
    partial_totals = salted.groupBy(*keys, "_salt").agg(
        *(agg_func(value).alias(name) for name, value in totals.items())
    )
    group_totals = partial_totals.withColumns(
        {name: agg_func(name).over(Window.partitionBy(*keys)) for name in totals}
    )
    return salted.join(group_totals, [*keys, "_salt"]).select(*df.columns, *totals)


def explode_range(df: DataFrame, count: Column, name: str) -> DataFrame:
    """Repeat each row `count` times, numbered from 0, without building an array of that length."""
    blocks = df.filter(count > 0).withColumn(
        "_from", F.explode(F.sequence(F.lit(0), count - 1, F.lit(RANGE_BLOCK)))
    )
    block_indices = F.sequence(
        "_from", F.least(F.col("_from") + RANGE_BLOCK, count) - 1
    )
    return blocks.withColumn(name, F.explode(block_indices)).drop("_from")


def repartition_for_compute(
    df: DataFrame, *partition_cols: str, tasks: int = 0
) -> DataFrame:
    """Repartition across all cores, or more `tasks`, before a step that is compute-heavy for its input size."""
    default_tasks = task_count(df.sparkSession)
    return df.repartition(
        max(default_tasks, min(tasks, MAX_TASK_WAVES * default_tasks)), *partition_cols
    )


def repartition_small_input(df: DataFrame, *partition_cols: str) -> DataFrame:
    """Repartition streams and inputs with fewer files than cores. Larger inputs already have enough parallelism."""
    is_small = (
        df.isStreaming
        or len(df.inputFiles()) < df.sparkSession.sparkContext.defaultParallelism
    )
    return repartition_for_compute(df, *partition_cols) if is_small else df


def meet_in_cells(
    left: DataFrame,
    right: DataFrame,
    cell_count: int,
    func: Callable[[pa.Table, pa.Table], pa.Table],
    schema: str,
) -> DataFrame:
    """Cogroup both sides by `cell` and apply `func` to each group. Each cell must be bounded in size."""
    # Using more tasks than cells reduces collisions. Re-aliasing columns with `toDF` disambiguates the two sides.
    sides = (
        repartition_for_compute(side.toDF(*side.columns), "cell", tasks=4 * cell_count)
        for side in (left, right)
    )
    left_cells, right_cells = (side.groupBy("cell") for side in sides)
    return left_cells.cogroup(right_cells).applyInArrow(func, schema)
