"""Per-group top-k and row numbering that avoid sorting a whole group in a single task."""

from collections.abc import Mapping, Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from tonearm.operators.skew import salt_column
from tonearm.session import task_count
from tonearm.sources.scratch import materialize

Order = Sequence[Column | str]


def top_k(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    k: int,
    output_col: str = "rank",
    ties: bool = False,
) -> DataFrame:
    """Return the top `k` rows of each group, ranked from 1. With `ties`, tied rows share a rank and are all kept.

    Because `k` is a constant, Spark applies the per-group limit in each task before the shuffle.
    """
    rank = F.rank() if ties else F.row_number()
    return df.withColumn(
        output_col, rank.over(Window.partitionBy(*keys).orderBy(*order))
    ).filter(F.col(output_col) <= k)


def top_k_with_totals(
    df: DataFrame,
    keys: Sequence[str],
    order: Order,
    k: int | Column,
    salt_by: Sequence[str],
    totals: Mapping[str, Column],
    ties: bool = False,
) -> DataFrame:
    """Like `top_k`, but also sum `totals` over the whole group. `k` may be a column that varies by group.

    Each group is salted with a hash of `salt_by`, unless the input is already partitioned on a `_salt` column. Each
    salt bucket emits its local top `k` and its subtotals, so the input is read once and the second stage processes
    a bounded number of rows per group.
    """
    rank = F.rank() if ties else F.row_number()
    salted_window = Window.partitionBy(*keys, "_salt").orderBy(*order)
    group_window = Window.partitionBy(*keys).orderBy(*order)
    unbounded_frame = (Window.unboundedPreceding, Window.unboundedFollowing)

    is_first_in_bucket = F.row_number().over(salted_window) == 1
    subtotals = {
        name: F.when(
            is_first_in_bucket,
            F.sum(value).over(salted_window.rowsBetween(*unbounded_frame)),
        )
        for name, value in totals.items()
    }
    salted = (
        df
        if "_salt" in df.columns
        else df.withColumn("_salt", salt_column(df, salt_by))
    )
    local_top_k = salted.withColumns(
        {"rank": rank.over(salted_window), **subtotals}
    ).filter(F.col("rank") <= k)
    group_totals = {
        name: F.sum(name).over(group_window.rowsBetween(*unbounded_frame))
        for name in totals
    }
    return (
        local_top_k.withColumns({"rank": rank.over(group_window), **group_totals})
        .filter(F.col("rank") <= k)
        .drop("_salt")
    )


def number_rows(
    df: DataFrame, keys: Sequence[str], order: Order, output_col: str
) -> DataFrame:
    """Assign row numbers from 1 within each group, or globally if `keys` is empty. Keys must not be null.

    The input is range-partitioned, which splits large groups, and materialized to fix the partition boundaries.
    A row's number is its position within its group in the partition plus the group's row count in earlier partitions.
    """
    sorted_df = df.repartitionByRange(*keys, *order).sortWithinPartitions(*keys, *order)
    partitioned = materialize(
        sorted_df.selectExpr(
            "*",
            "spark_partition_id() AS _range",
            "monotonically_increasing_id() AS _place",
        )
    )
    partition_stats = partitioned.groupBy(*keys, "_range").agg(
        F.min("_place").alias("_first"), F.count("*").alias("_size")
    )
    row_number = F.expr("_before + _place - _first + 1")
    return partitioned.join(
        _with_partition_offsets(partition_stats, keys), [*keys, "_range"]
    ).select(*df.columns, row_number.alias(output_col))


def running_count(
    df: DataFrame, keys: Sequence[str], order: Order, condition: Column, output_col: str
) -> DataFrame:
    """Add an inclusive running count of the rows matching `condition` in each group. Scales like `number_rows`."""
    partitioned = materialize(
        df.repartitionByRange(*keys, *order).withColumn(
            "_range", F.spark_partition_id()
        )
    )
    partition_stats = partitioned.groupBy(*keys, "_range").agg(
        F.count_if(condition).alias("_size")
    )
    running_window = (
        Window.partitionBy(*keys, "_range")
        .orderBy(*order)
        .rowsBetween(Window.unboundedPreceding, 0)
    )
    repartitioned = partitioned.repartitionById(task_count(df.sparkSession), "_range")
    local_counts = repartitioned.withColumn(
        output_col, F.count_if(condition).over(running_window)
    )
    global_count = F.col("_before") + F.col(output_col)
    return local_counts.join(
        _with_partition_offsets(partition_stats, keys), [*keys, "_range"]
    ).select(*df.columns, global_count.alias(output_col))


def _with_partition_offsets(
    partition_stats: DataFrame, keys: Sequence[str]
) -> DataFrame:
    """Add each group's total size in earlier partitions. The window holds at most one row per shuffle partition."""
    running_window = Window.partitionBy(*keys).orderBy("_range")
    return partition_stats.withColumn(
        "_before", F.sum("_size").over(running_window) - F.col("_size")
    )
